"""Data skew tests: huge invoices generate no unnecessary pairs, and hot keys span partitions."""

import pytest
from pyspark.sql import functions as F
from tests.lines import line, write_parquet
from tillmart.models import recommendations
from tillmart.operators import products
from tillmart.scale import joins, pairs
from tillmart.schema import RAW_SCHEMA

UNSKEWED_LINES = [
    line(str(n), f"P{code}") for n in range(144) for code in range(n % 12, 60, 12)
]


@pytest.fixture(scope="module")
def huge_invoices(tmp_path_factory):
    """Write typical baskets, one large invoice with duplicate lines, and two huge invoices."""
    duplicate_lines = [line("repeated", f"R{code}") for code in range(300)] * 12
    huge_invoice_lines = [
        line(invoice, f"{invoice}{code}")
        for invoice in ("P", "Q")
        for code in range(600)
    ]
    data_dir = tmp_path_factory.mktemp("huge")
    write_parquet(
        data_dir / "invoice_lines.parquet",
        [*UNSKEWED_LINES, *duplicate_lines, *huge_invoice_lines],
        RAW_SCHEMA,
    )
    return str(data_dir)


@pytest.mark.parametrize(
    ("job", "key"),
    [
        (products.product_pareto_top20, ("stock_code", "HOT")),
        (products.product_return_risk_top20, ("stock_code", "HOT")),
        (recommendations.product_recommendations, ("item", "HOT")),
        (recommendations.product_recommendations, ("place", 1)),
    ],
)
def test_hot_join_key_is_spread_across_partitions(
    clean_of, as_on_a_cluster, monkeypatch, job, key
):
    (join_key, hot_value), partition_counts, join_staged = key, [], joins.join_staged

    def spy_join_staged(left_df, right_df, on, *args, **kwargs):
        joined_df = join_staged(left_df, right_df, on, *args, **kwargs)
        if on == [join_key]:
            key_partitions = joined_df.select(
                join_key, F.spark_partition_id()
            ).collect()
            partition_counts.append(
                len(
                    {
                        partition
                        for value, partition in key_partitions
                        if value == hot_value
                    }
                )
            )
        return joined_df

    for module in (joins, pairs, products, recommendations):
        monkeypatch.setattr(module, "join_staged", spy_join_staged)
    sales = [
        line(str(n), code, price="9", time=f"{n % 12 + 1}/2/23 9:00", customer=str(n))
        for n in range(300)
        for code in ("HOT", f"A{n % 5}", f"B{n % 50}")
    ]
    job(clean_of([*sales, line("C1", "HOT", quantity=-1)]).coalesce(1))
    assert partition_counts and min(partition_counts) > 1
