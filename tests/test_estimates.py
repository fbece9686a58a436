"""Test that approximations and samples stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from decimal import Decimal
from statistics import fmean

import pytest

from sitebook.model import TABLES
from sitebook.plans.purchasing.controls import purchase_audit_sample
from sitebook.plans.purchasing.prices import approx_price_quantiles
from sitebook.plans.quality.profile import profile_tables
from sitebook.plans.workforce.assignments import approx_workers_per_city
from tests.comparison import connect, collect_sorted
from tests.hostile import generate_adversarial_tables
from tests.tables import write_tables


@pytest.fixture(params=["hostile", "large"])
def data_dir(request, hostile_dir, data_root) -> str:
    return hostile_dir if request.param == "hostile" else str(data_root / "sf0.1")


def is_close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= 0.05 * exact


def test_profile_has_exact_counts_and_approx_distinct_counts(spark, data_dir):
    profile = {
        row[:2]: row[2:] for row in collect_sorted(profile_tables(spark, data_dir))
    }
    assert set(profile) == {
        (table.name, column) for table in TABLES for column in table.columns
    }
    connection = connect(data_dir)
    for (table, column), (row_count, null_count, approx_distinct) in profile.items():
        count_exprs = f"count(*), count(*) - count({column}), count(DISTINCT {column})"
        ((*exact_counts, exact_distinct),) = connection.sql(
            f"SELECT {count_exprs} FROM {table}"
        ).fetchall()
        assert [row_count, null_count] == exact_counts
        assert is_close(approx_distinct, exact_distinct), (table, column)


def test_workers_per_city_is_within_tolerance(spark, data_dir):
    exact_result = connect(data_dir).sql("""
        SELECT city, year(date_from), count(DISTINCT employee_id)
        FROM work_assignment JOIN job_order USING (order_id)
        WHERE city <> '' AND employee_id IS NOT NULL AND date_from IS NOT NULL
        GROUP BY GROUPING SETS ((city, year(date_from)), (city))""")
    exact_counts = {row[:2]: row[2] for row in exact_result.fetchall()}
    estimates = {
        row[:2]: row[2]
        for row in collect_sorted(approx_workers_per_city(spark, data_dir))
    }
    assert estimates.keys() == exact_counts.keys()
    assert all(
        is_close(estimates[group], count) for group, count in exact_counts.items()
    )


def test_price_quantiles_are_within_rank_tolerance(spark, data_dir):
    exact_result = connect(data_dir).sql("""
        SELECT kind, list(price ORDER BY price) FROM (SELECT DISTINCT * FROM material)
        WHERE price >= 0 GROUP BY kind""")
    prices_by_kind = dict(exact_result.fetchall())
    estimates = collect_sorted(approx_price_quantiles(spark, data_dir))
    assert len(estimates) == len(prices_by_kind)
    for kind, count, *quantiles in estimates:
        prices = prices_by_kind.pop(kind)
        assert count == len(prices)
        for probability, price in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(prices, price) + 1
            max_rank = bisect_right(prices, price)
            tolerance = 0.002 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_audit_sample_is_stratified_by_buyer_and_unbiased(spark, data_dir):
    exact_result = connect(data_dir).sql("""
        SELECT employee_id, list_sort(list(DISTINCT material_id)) FROM material
        WHERE employee_id IS NOT NULL GROUP BY employee_id""")
    purchases_by_buyer = dict(exact_result.fetchall())
    picks, positions = defaultdict(list), {}
    for employee_id, pick_no, material_id, count in collect_sorted(
        purchase_audit_sample(spark, data_dir)
    ):
        assert (
            count == len(purchases_by_buyer[employee_id])
            and material_id not in positions
        )
        picks[employee_id].append(pick_no)
        positions[material_id] = (
            purchases_by_buyer[employee_id].index(material_id) + 0.5
        ) / count
    assert picks == {
        e: [1, 2, 3, 4, 5][: len(purchases)]
        for e, purchases in purchases_by_buyer.items()
    }
    assert fmean(positions.values()) == pytest.approx(0.5, abs=0.06)


def test_audit_sample_depends_on_seed_not_row_order(spark, tmp_path):
    rows = generate_adversarial_tables(seed=6)["material"]
    forward_dir = write_tables(tmp_path / "forward", material=rows)
    reversed_dir = write_tables(tmp_path / "backward", material=rows[::-1])
    sample = collect_sorted(purchase_audit_sample(spark, forward_dir))
    assert collect_sorted(purchase_audit_sample(spark, reversed_dir)) == sample
    assert collect_sorted(purchase_audit_sample(spark, forward_dir, seed=1)) != sample


def test_quantiles_preserve_decimals_beyond_double_precision(spark, tmp_path):
    max_price = Decimal("9999999999999999.99")
    precise_price = Decimal("1234567890123456.78")
    cent = Decimal("0.01")
    prices = [
        ("a", precise_price),
        ("b", max_price),
        *(("c", max_price - n * cent) for n in range(100)),
    ]
    rows = [
        {"material_id": n, "kind": k, "price": price}
        for n, (k, price) in enumerate(prices)
    ]
    assert collect_sorted(
        approx_price_quantiles(spark, write_tables(tmp_path, material=rows))
    ) == [
        ("a", 1, precise_price, precise_price, precise_price),
        ("b", 1, max_price, max_price, max_price),
        ("c", 100, *(max_price - n * cent for n in (50, 10, 1))),
    ]
