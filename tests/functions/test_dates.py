from datetime import date

import pytest

from coverbook.functions.dates import last_quarter_end, month_ends


def test_month_ends_has_inclusive_bounds_and_handles_leap_days():
    ends = month_ends(date(2023, 12, 31), date(2024, 3, 30))
    assert ends == [date(2023, 12, 31), date(2024, 1, 31), date(2024, 2, 29)]


@pytest.mark.parametrize(
    ("day", "end"),
    [
        (date(2024, 1, 1), date(2023, 12, 31)),
        (date(2024, 3, 31), date(2023, 12, 31)),
        (date(2024, 8, 15), date(2024, 6, 30)),
    ],
)
def test_last_quarter_end_returns_end_of_previous_quarter(day, end):
    assert last_quarter_end(day) == end
