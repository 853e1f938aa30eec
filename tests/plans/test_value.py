import re
import unicodedata
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from coverbook.plans.value import identity, lifetime, queries
from coverbook.schema import CUSTOMERS, POLICIES
from coverbook.sources.book import Book
from tests.brute_force import lowest_connected, single_edit_pairs
from tests.support import (
    assert_same_rows,
    column,
    make_dataframe,
    make_rows,
    run_sql,
    collect_tuples,
)


@pytest.mark.parametrize("limit", [1, 2, 30, None])
def test_segment_mean_and_percentile_are_independent_of_limit(spark, limit):
    customers = make_rows(
        "cliente_id segmento", *enumerate(["PF", "PF", "PF", "PF", "PJ"])
    )
    policy_values = [
        (0, 100, "Ativa"),
        (1, 100, "Vencida"),
        (2, 400, "Ativa"),
        (3, 900, "Cancelada"),
    ]
    policy_values += [(4, 1.00, "Ativa"), (4, 1.01, "Ativa")]
    policies = make_rows(
        "apolice_id cliente_id premio_anual status",
        *((i, *row) for i, row in enumerate(policy_values)),
    )
    ltv_df = lifetime.customer_ltv(
        make_dataframe(spark, CUSTOMERS, customers),
        make_dataframe(spark, POLICIES, policies),
        limit,
    )
    expected = [
        (2, 400.0, 200.0, 200.0, 100.0),
        (0, 100.0, 200.0, -100.0, 0.0),
        (1, 100.0, 200.0, -100.0, 0.0),
        (4, 1.01, 2.01, 0.0, 0.0),
    ]
    actual = [(row[0], *row[-4:]) for row in collect_tuples(ltv_df)]
    assert_same_rows(actual, expected[:limit], ordered=limit is not None)


def test_top_n_optimization_matches_full_ranking(spark, odd_book):
    book = Book(spark, odd_book)
    assert_same_rows(
        collect_tuples(
            lifetime.customer_ltv(book.customers, book.policies, limit=1_000)
        ),
        collect_tuples(
            lifetime.customer_ltv(book.customers, book.policies, limit=None)
        ),
    )


def test_approximate_percentiles_are_monotonic_and_within_tolerance(spark, any_book):
    approx_rows = collect_tuples(queries.approx_ltv_percentile(spark, any_book))
    exact_df = queries.customer_ltv_all(spark, any_book).filter(
        "ltv_estimado IS NOT NULL"
    )
    assert_same_rows(
        [row[:3] for row in approx_rows],
        collect_tuples(exact_df, "cliente_id", "segmento", "ltv_estimado"),
    )
    pairs_by_segment = defaultdict(list)
    for _, segment, value, percentile in approx_rows:
        pairs_by_segment[segment].append((value, percentile))
    for pairs in map(sorted, pairs_by_segment.values()):
        values, percentiles = map(list, zip(*pairs))
        assert percentiles == sorted(percentiles) and len(set(pairs)) == len(
            set(values)
        )
        for value, percentile in pairs:
            assert percentile >= max(
                100 * bisect_left(values, value) / len(values) - 1, 0
            )
            assert percentile <= min(
                100 * bisect_right(values, value) / len(values) + 1, 100
            )


PAYING_CUSTOMERS_SQL = """
    SELECT DISTINCT
        ramo,
        date_trunc('month', data_vencimento)::DATE AS mes,
        count(DISTINCT cliente_id) OVER (PARTITION BY ramo, mes),
        count(DISTINCT cliente_id)
            OVER (PARTITION BY ramo ORDER BY mes RANGE INTERVAL 11 MONTH PRECEDING)
    FROM (FROM pagamentos WHERE status = 'Pago') JOIN apolices USING (apolice_id)
    WHERE data_vencimento IS NOT NULL AND cliente_id IS NOT NULL
"""


def test_approximate_paying_customer_counts_are_within_five_percent(spark, any_book):
    exact_counts = {
        row[:2]: row[2:] for row in run_sql(any_book, PAYING_CUSTOMERS_SQL)[1]
    }
    approx_rows = collect_tuples(queries.approx_paying_customers(spark, any_book))
    assert len(approx_rows) == len(exact_counts)
    for row in approx_rows:
        assert min(row[2:]) >= 1 and row[2:] == pytest.approx(
            exact_counts[row[:2]], rel=0.05, abs=2
        )


CUSTOMER_VALUES_SQL = """
    SELECT cliente_id, nome, estado, segmento, coalesce(sum(premio_anual), 0)
    FROM clientes
    LEFT JOIN (SELECT DISTINCT * FROM apolices WHERE status IN ('Ativa', 'Vencida'))
        USING (cliente_id)
    GROUP BY ALL
"""


def test_identity_groups_match_brute_force_comparison(spark, any_book):
    _, customers = run_sql(any_book, CUSTOMER_VALUES_SQL)
    normalized_names = [
        (
            key,
            blocking_key,
            re.sub("[^a-z0-9]", "", unicodedata.normalize("NFD", name or "").lower()),
        )
        for key, name, *blocking_key, _ in customers
    ]
    roots = lowest_connected(
        single_edit_pairs(
            [n for n in normalized_names if None not in n[1] and len(n[2]) >= 8]
        )
    )
    group_ids = {key: roots.get(key, key) for key, *_ in customers}
    group_sizes = Counter(group_ids.values())
    group_ltvs = Counter()
    for key, *_, ltv in customers:
        group_ltvs[group_ids[key]] += ltv
    assert max(group_sizes.values()) > 2
    assert_same_rows(
        collect_tuples(queries.customer_identity_groups(spark, any_book)),
        [
            (key, group_id, group_sizes[group_id], float(group_ltvs[group_id]))
            for key, group_id in group_ids.items()
        ],
    )


def test_numbered_names_form_one_large_identity_group(spark):
    numbered_names = ((key, f"Cliente_{key}") for key in range(3_000))
    customers = make_rows(
        "cliente_id nome", *numbered_names, estado="SP", segmento="PF"
    )
    groups_df = identity.customer_identity_groups(
        make_dataframe(spark, CUSTOMERS, customers), make_dataframe(spark, POLICIES)
    )
    assert column(groups_df, "tamanho_grupo") == [3_000] * 3_000
