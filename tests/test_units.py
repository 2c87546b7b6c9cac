"""Hand-built cases for each operator's edge semantics, on small frames the tests build."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from churnlens.functions import parse_number, parse_small_int, round_half_even, strip_ws
from churnlens.operators import cleaning as cl
from churnlens.operators import detail as dt
from churnlens.operators import features as ft
from churnlens.operators import segments as sg
from churnlens.schema import MissingColumnsError, REQUIRED_COLUMNS, SEGMENT_SCHEMA, require_columns
from churnlens.sources import sinks


def one_column(spark, values, kind="string"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {kind}")


def column(df, expr):
    return [r[0] for r in df.orderBy("i").select(expr).collect()]


def test_strip_matches_python_strip(spark):
    values = ["\t Yes　", "  ", "a b", "\x1cX\x1f", " z ", None]
    got = column(one_column(spark, values), strip_ws("v"))
    assert got == [v.strip() if v is not None else None for v in values]


def test_churn_flag_readings(spark):
    values = [" YES ", "True", "1", "no", "y", "1.0", None, "maybe"]
    df = cl.normalize_flag(one_column(spark, values).withColumnRenamed("v", "churn_flag"))
    assert [r.churn_flag for r in df.orderBy("i").collect()] == [1, 1, 1, 0, 0, 0, 0, 0]


def test_lenient_numbers(spark):
    values = [" 12 ", "1e3", "1d", "1,000", "$5", "NaN", "inf", "1e999", "-3", ".5", "0x1p6", "12 months", None]
    got = column(one_column(spark, values), parse_number("v"))
    assert got == [12.0, 1000.0, None, None, None, None, None, None, -3.0, 0.5, None, None, None]


def test_small_int_flag(spark):
    ok = column(one_column(spark, ["1", "1.0", "0", "true", "FALSE", " 1 ", "-1.9"]), parse_small_int("v"))
    assert ok == [1, 1, 0, 1, 0, 1, -1]
    for bad in (None, "Yes", "300", "1e999"):
        with pytest.raises(Exception, match="senior_citizen"):
            one_column(spark, [bad]).select(parse_small_int("v")).collect()


def test_rounding_on_scaled_binary_value(spark):
    got = column(one_column(spark, [0.125, 1.015, 0.545, None], "double"), round_half_even("v", 2))
    assert got == [0.12, 1.01, 0.55, None]


def test_keep_last_dedup_keeps_whole_last_row(spark):
    rows = [(1, "A", "10"), (2, "B", "20"), (3, "A", None), (4, None, "x"), (5, None, "y"), (5, None, "y")]
    df = spark.createDataFrame(rows, "record_id long, customer_id string, monthly_charges string")
    kept = sorted((r.record_id, r.monthly_charges) for r in cl.dedup_keep_last(df).collect())
    assert kept == [(2, "20"), (3, None), (5, "y")]


def test_keep_last_dedup_broadcasts_no_ids(spark):
    """Spark takes these rows for few, as it does not know how many ``explode`` makes."""
    ids = F.concat((F.col("id") % 10).cast("string"), F.lit("#"), F.col("copy").cast("string"))
    rows = spark.range(100).withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(999))))
    rows = rows.select(F.struct("copy", "id").alias("record_id"), ids.alias("customer_id"))
    kept = cl.dedup_keep_last(rows)
    assert kept.count() == 10_000
    assert "Broadcast" not in kept._jdf.queryExecution().executedPlan().toString()


def test_keep_last_dedup_sorts_only_rows_it_keeps(spark):
    rows = spark.range(100).select(F.col("id").alias("record_id"), (F.col("id") % 10).cast("string").alias("customer_id"))
    kept = cl.dedup_keep_last(rows)
    assert sorted(r.record_id for r in kept.collect()) == list(range(90, 100))
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def test_missing_tokens_exact(spark):
    values = ["NA", "None", "", " ", " NA", "none", "#N/A N/A", "-1.#QNAN", "ok"]
    df = cl.missing_tokens(one_column(spark, values).withColumnRenamed("v", "gender"), ["gender"])
    assert [r.gender for r in df.orderBy("i").collect()] == [None, None, None, " ", " NA", "none", None, None, "ok"]


def _typed(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


TYPED_SCHEMA = (
    "tenure_months double, monthly_charges double, last_activity_days double, total_charges double, "
    "contract_type string, payment_method string, internet_service string"
)


def test_statistics_median_mode_bounds(spark):
    rows = [
        (1.0, float(i), 1.0, None if i == 0 else 5.0, "b" if i % 2 else "a", "x", None)
        for i in range(101)
    ]
    rows.append((None, None, None, 1.0, None, None, None))
    stats = cl.cleaning_statistics(_typed(spark, rows, TYPED_SCHEMA)).first().asDict()
    s = {k.removeprefix(cl.STAT): v for k, v in stats.items()}
    assert s["rows"] == 102
    assert s["monthly_charges_median"] == 50.0
    assert s["monthly_charges_missing"] == 1
    assert s["total_charges_missing"] == 1
    # median-filled charges: 0..100 plus 50; the 1st and 99th percentiles interpolate
    values = sorted([float(i) for i in range(101)] + [50.0])
    h_lo, h_hi = 0.01 * (len(values) - 1), 0.99 * (len(values) - 1)
    expect_lo = values[int(h_lo)] + (h_lo - int(h_lo)) * (values[int(h_lo) + 1] - values[int(h_lo)])
    expect_hi = values[int(h_hi)] + (h_hi - int(h_hi)) * (values[int(h_hi) + 1] - values[int(h_hi)])
    assert s["monthly_charges_lower"] == pytest.approx(expect_lo, abs=1e-12)
    assert s["monthly_charges_upper"] == pytest.approx(expect_hi, abs=1e-12)
    assert s["monthly_charges_clamped"] == sum(1 for v in values if v < expect_lo or v > expect_hi)
    assert s["contract_type_mode"] == "a"  # 51 even rows read "a", 50 odd rows "b"
    assert s["payment_method_mode"] == "x"
    assert s["internet_service_mode"] is None


def test_median_even_count_and_ties(spark):
    rows = [(v, 1.0, 1.0, 1.0, m, "p", "i") for v, m in [(1.0, "b"), (2.0, "a"), (3.0, "b"), (10.0, "a")]]
    s = cl.cleaning_statistics(_typed(spark, rows, TYPED_SCHEMA)).first()
    assert s[f"{cl.STAT}tenure_months_median"] == 2.5
    assert s[f"{cl.STAT}contract_type_mode"] == "a"


def test_all_null_column_stays_null(spark):
    rows = [(None, None, None, None, None, None, None)] * 3
    s = cl.cleaning_statistics(_typed(spark, rows, TYPED_SCHEMA)).first()
    assert s[f"{cl.STAT}tenure_months_median"] is None
    assert s[f"{cl.STAT}tenure_months_lower"] is None


def test_bands_are_right_closed(spark):
    tenure = column(one_column(spark, [0.0, 6.0, 6.5, 12.0, 60.0, 60.5, -1.0, None], "double"), ft.tenure_band("v"))
    assert tenure == ["nan", "0-6 mo", "7-12 mo", "7-12 mo", "37-60 mo", "60+ mo", "nan", "nan"]
    charge = column(one_column(spark, [0.0, 30.0, 55.0, 75.0, 90.0, 90.01], "double"), ft.charge_band("v"))
    assert charge == ["nan", "<$30", "$30-$55", "$55-$75", "$75-$90", "$90+"]


def test_contract_canonical(spark):
    got = column(one_column(spark, [" TWO YEAR ", "Quarterly", "Unknown", "month-to-month", "2 Year", ""]), ft.canonical_contract("v"))
    assert got == ["Two Year", "Month-to-Month", "Month-to-Month", "Month-to-Month", "Month-to-Month", "Month-to-Month"]


FEATURE_ROW = (
    "contract_type string, tenure_months double, monthly_charges double, last_activity_days double, "
    "num_products double, tech_support string, churn_flag tinyint, streaming_tv string, streaming_movies string, "
    "online_security string, phone_service string"
)


def test_risk_revenue_value_engagement(spark):
    rows = [
        ("Month-to-Month", 11.0, 76.0, 31.0, 1.0, "No", 1, "Yes", "yes", "No", "Unknown"),
        ("One Year", 12.0, 75.0, 30.0, None, "no", 0, "Yes", "Yes", "Yes", "Yes"),
        ("Two Year", None, None, None, None, "Yes", 1, "No", "No", "No", "No"),
    ]
    df = spark.createDataFrame(rows, FEATURE_ROW).select(
        ft.risk_score().alias("score"),
        ft.revenue_at_risk().alias("revenue"),
        ft.projected_clv().alias("clv"),
        ft.engagement_score().alias("engagement"),
    )
    got = [tuple(r) for r in df.collect()]
    assert got == [(100, 76.0, 456.0, 1), (0, 0.0, 900.0, 4), (0, None, None, 1)]


def test_segment_counts_null_id_in_rates_only(spark):
    rows = [("A", 0, 10.0, 60), (None, 1, None, 45)]
    df = spark.createDataFrame(rows, "customer_id string, churn_flag tinyint, monthly_charges double, churn_risk_score int")
    df = df.withColumns(
        {
            "k": F.lit("s"),
            "tenure_months": F.lit(1.0),
            "monthly_revenue_at_risk": F.when(F.col("churn_flag") == 1, F.col("monthly_charges")).otherwise(F.lit(0.0)),
            "projected_clv": F.col("monthly_charges") * 6,
            "engagement_score": F.lit(1),
        }
    )
    r = sg.segment_aggregate(df, ["k"]).first()
    assert (r.total_customers, r.churned_customers, r.churn_rate) == (1, 1, 0.5)
    assert r.high_risk_customers == 1
    assert r.revenue_at_risk == 0.0


def test_all_null_charges_sum_to_zero(spark):
    df = spark.createDataFrame([("A", 1, None), ("B", 1, None)], "customer_id string, churn_flag tinyint, monthly_charges double")
    df = df.withColumns(
        {
            "k": F.lit("s"),
            "tenure_months": F.lit(1.0),
            "monthly_revenue_at_risk": F.col("monthly_charges"),
            "projected_clv": F.col("monthly_charges") * 6,
            "churn_risk_score": F.lit(10),
            "engagement_score": F.lit(1),
        }
    )
    r = sg.segment_aggregate(df, ["k"]).first()
    assert (r.total_monthly_revenue, r.revenue_at_risk) == (0.0, 0.0)
    assert r.avg_monthly_charges is None and r.avg_clv is None


def test_threshold_filter_and_count(spark):
    df = spark.createDataFrame([("a", s) for s in (45, 50, 55, 60)], "customer_id string, churn_risk_score int")
    assert dt.high_risk_filter(df).count() == 3
    assert df.agg(sg.count_at_least("churn_risk_score", 60)).first()[0] == 1


def test_top_k_breaks_ties_by_id_nulls_last(spark):
    rows = [("C", 70), ("B", 70), ("A", 55), ("D", 90), (None, 90), ("E", 70)]
    df = spark.createDataFrame(rows, "customer_id string, churn_risk_score int")
    assert [r.customer_id for r in dt.top_k(df, 2).collect()] == ["D", None]
    assert [r.customer_id for r in dt.top_k(df, 4).collect()] == ["D", None, "B", "C"]
    assert [r.customer_id for r in dt.top_k(df, 10).collect()] == ["D", None, "B", "C", "E", "A"]


def test_top_k_many_ties_across_partitions(spark):
    df = spark.range(0, 5000).select(
        F.format_string("C%05d", F.col("id")).alias("customer_id"),
        (F.lit(50) + (F.col("id") % 3) * 5).cast("int").alias("churn_risk_score"),
    ).repartition(7)
    got = [(r.churn_risk_score, r.customer_id) for r in dt.top_k(df, 1000).collect()]
    brute = sorted(((r.churn_risk_score, r.customer_id) for r in df.collect()), key=lambda t: (-t[0], t[1]))[:1000]
    assert got == brute


def test_required_columns_named_in_order(spark):
    df = spark.createDataFrame([tuple("x" for _ in REQUIRED_COLUMNS[2:])], [c for c in REQUIRED_COLUMNS[2:] if c not in ("gender", "partner")] + ["gender_x", "partner_x"])
    with pytest.raises(MissingColumnsError) as err:
        require_columns(df)
    assert "['customer_id', 'churn_flag', 'gender', 'partner']" in str(err.value)


def test_csv_round_trip_keeps_odd_text(spark, tmp_path):
    # made-up segment rows whose text holds commas, quotes, line breaks and an empty string
    row = ('0-6 mo', '$30-$55', 'Month, "to"\nMonth', '', 1, ' DSL ', 3, 1, 0.3333, 1.5, 20.25, 60.75, 20.25, 121.5, 55.0, 2.0, 1)
    df = spark.createDataFrame([row, ("nan", "<$30", "x", None, 0, "y", 0, 0, None, None, None, 0.0, 0.0, None, None, None, 0)], SEGMENT_SCHEMA)
    run = sinks.publish({"extract": df}, str(tmp_path / "out"), formats=("csv",))
    back = sinks.read_published(spark, str(tmp_path / "out"), "extract", "csv", SEGMENT_SCHEMA, run)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
