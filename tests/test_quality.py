from __future__ import annotations

from rowcheck import assert_same_rows, duck_rows, spark_rows

from tillroll.plans import quality


def test_primary_key_audit_matches_duckdb_sql(spark, sf001):
    df = quality.primary_key_audit(spark, sf001)
    fact = df.filter("table_name = 'fact_transactions'").count()
    assert fact > 0
    assert_same_rows(spark_rows(df), duck_rows(sf001, quality.PRIMARY_KEY_AUDIT_SQL))


def test_constraint_violations_match_duckdb_sql(spark, sf001):
    df = quality.constraint_violations(spark, sf001)
    assert_same_rows(spark_rows(df), duck_rows(sf001, quality.CONSTRAINT_VIOLATIONS_SQL))


def test_load_staging_and_row_counts_match_duckdb_sql(spark, sf001):
    df = quality.load_staging(spark, sf001)
    assert df.columns == ["table_name", "rows_loaded", "rows_rejected"]
    assert_same_rows(spark_rows(df), duck_rows(sf001, quality.LOAD_STAGING_SQL))
    counts = quality.staging_row_counts(spark, sf001)
    assert_same_rows(spark_rows(counts), duck_rows(sf001, quality.STAGING_ROW_COUNTS_SQL))
    rejects = spark.table("staging.load_rejects").filter("table_name = 'hier_prod'").count()
    assert rejects >= 1


def test_describe_table_specs_covers_every_declared_column(spark, sf001):
    rows = quality.describe_table_specs(spark, sf001).collect()
    assert len(rows) == sum(len(s.columns) for s in quality.ALL_SPECS)
    by_col = {(r.table_name, r.column_name): r for r in rows}
    assert by_col[("fact_transactions", "order_id")].is_key
    assert by_col[("fact_transactions", "dt")].declared_type == "TIMESTAMP_NTZ"
    assert by_col[("fact_transactions", "dt")].nullable and not by_col[("fact_transactions", "order_id")].nullable
    assert by_col[("hier_prod", "sku_label")].max_length == 255
    assert by_col[("hier_prod", "sku_label")].max_observed_length > 255
    assert by_col[("mview_weekly_sales", "last_updated")].null_rows == 0
