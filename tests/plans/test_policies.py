from datetime import date, datetime

from coverbook.plans.policies import history, queries, renewals
from coverbook.schema import POLICIES, POLICY_CHANGES
from tests.support import (
    assert_matches_reference_sql,
    make_dataframe,
    make_rows,
    collect_tuples,
)

TERM_COLUMNS = "apolice_id data_inicio data_fim"
CHANGE_COLUMNS = "movimento_id operacao premio_anual alterado_em recebido_em"
ACTIVE_POLICY = {"apolice_id": 1, "ramo": "Vida", "status": "Ativa"}


def test_renewal_links_to_latest_policy_ended_within_thirty_days(spark):
    rows = make_rows(
        TERM_COLUMNS,
        (1, "2019-01-01", "2019-12-31"),
        (2, "2019-02-01", "2020-01-01"),
        (3, "2019-03-01", "2020-01-01"),
        (4, "2020-01-31", "2021-01-31"),
        (5, "2020-02-01", "2022-01-01"),
        (6, "2021-01-31", "2021-06-01"),
        cliente_id=1,
        ramo="Auto",
        premio_anual=10,
    )
    chains_df = renewals.policy_renewal_chains(
        make_dataframe(spark, POLICIES, rows)
    ).filter("renovacoes > 0")
    assert sorted(collect_tuples(chains_df)) == [
        (4, 2, 2, 1, date(2019, 2, 1), 20),
        (6, 4, 2, 2, date(2019, 2, 1), 30),
    ]


def test_single_renewal_retains_only_one_of_two_expired_policies(spark):
    rows = make_rows(
        f"{TERM_COLUMNS} premio_anual",
        (1, "2022-01-10", "2023-01-10", 100),
        (2, "2022-01-20", "2023-01-20", 30),
        (3, "2023-02-01", "2024-01-02", 50),
        cliente_id=1,
        ramo="Auto",
    )
    rates_df = renewals.policy_retention_rates(
        make_dataframe(spark, POLICIES, rows), date(2024, 2, 1)
    )
    assert collect_tuples(rates_df) == [("Auto", date(2023, 1, 1), 2, 1, 130, 30, 50.0)]


def test_version_history_skips_noop_changes_and_leaves_gap_while_deleted(spark):
    changes = make_rows(
        CHANGE_COLUMNS,
        (1, "U", 10, "2024-02-01", "2024-09-01"),
        (2, "U", 99, "2024-03-01", "2024-03-01"),
        (3, "D", None, "2024-03-01", "2024-03-01"),
        (4, "D", None, "2024-04-01", "2024-04-01"),
        (5, "I", 10, "2024-05-01", "2024-05-01"),
        **ACTIVE_POLICY,
    )
    versions_df = history.policy_version_history(
        make_dataframe(spark, POLICIES, [ACTIVE_POLICY | {"premio_anual": 10}]),
        make_dataframe(spark, POLICY_CHANGES, changes),
    )
    assert sorted(
        collect_tuples(versions_df, "versao", "premio_anual", "valido_de", "valido_ate")
    ) == [
        (1, 10, None, datetime(2024, 3, 1)),
        (2, 10, datetime(2024, 5, 1), None),
    ]


def test_rerun_overwrites_stored_history(spark, odd_book, sample_book, tmp_path):
    queries.policy_version_history(spark, sample_book, tmp_path)
    stored_df = queries.policy_version_history(spark, odd_book, tmp_path)
    assert_matches_reference_sql(stored_df, queries.policy_version_history, odd_book)


def test_late_arriving_change_affects_only_effective_view(spark):
    changes = make_rows(
        CHANGE_COLUMNS,
        (1, "U", 15, "2024-02-29 23:59:59.999999", "2024-03-01"),
        **ACTIVE_POLICY,
    )
    premiums_df = history.active_premium_month_end(
        make_dataframe(spark, POLICIES, [ACTIVE_POLICY | {"premio_anual": 10}]),
        make_dataframe(spark, POLICY_CHANGES, changes),
        [date(2024, 2, 29)],
    )
    assert dict(collect_tuples(premiums_df, "visao", "total_premios")) == {
        "conhecida": 10,
        "efetiva": 15,
    }
