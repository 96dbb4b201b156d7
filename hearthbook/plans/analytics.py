"""Programme analytics over the savings and loan facts.

Every job starts from the same building blocks as the reports: measure values
parsed under pushed-down predicates, tied to households, summed early (per
household and day or month) and only then joined to the household dimension.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthbook.functions.amounts import is_decimal_text, parse_amount, trimmed
from hearthbook.functions.periods import AllTime, Year, Years, date_literal, month_start
from hearthbook.operators.facts import link_to_households, measure_values, positive_value_facts
from hearthbook.operators.medians import group_medians
from hearthbook.operators.topk import top_k_per_group
from hearthbook.operators.versions import latest_value_per_element
from hearthbook.plans.reports import households, savings_by_year
from hearthbook.session import checkpoint_dir
from hearthbook.schemas import (
    ATTENDED,
    FINE,
    LEVEL_NAMES,
    LOAN,
    LOAN_PURPOSE,
    LOAN_REPAID,
    REPORT_KEYS,
    SAVING,
)
from hearthbook.sources.tables import CaseTables

# Lower bounds of the saving amount bands; each band runs to the next bound.
HISTOGRAM_BANDS = (0.0, 10.0, 50.0, 100.0, 500.0, 1000.0, 5000.0)


def saving_facts(tables: CaseTables, period=AllTime(), strict: bool = True, keep=()) -> DataFrame:
    """Positive saving amounts with event, enrolment and household ids."""
    return positive_value_facts(
        tables.trackedentitydatavalue,
        tables.programstageinstance,
        tables.programinstance,
        SAVING,
        period,
        strict,
        keep,
    )


def _sum_double(col: str, name: str | None = None):
    return F.sum(col).cast("double").alias(name or col)


# ---------------------------------------------------------------------------
# Household-level measures
# ---------------------------------------------------------------------------


def household_saving_span(tables: CaseTables) -> DataFrame:
    """First and last saving day, saving days and lifetime total per household."""
    return saving_facts(tables).groupBy("trackedentityinstanceid").agg(
        F.min("report_date").alias("first_saving_date"),
        F.max("report_date").alias("last_saving_date"),
        F.count_distinct("report_date").alias("saving_days"),
        _sum_double("amount", "total_amount"),
    )


def household_cumulative_savings(tables: CaseTables) -> DataFrame:
    """Daily savings and the running balance per household.

    Summed per (household, day) first, so the running-sum window over a household
    holds at most one row per calendar day, however busy the household is.
    """
    daily = saving_facts(tables).groupBy("trackedentityinstanceid", "report_date").agg(
        F.sum("amount").alias("daily")
    )
    running = Window.partitionBy("trackedentityinstanceid").orderBy("report_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily.select(
        "trackedentityinstanceid",
        "report_date",
        F.col("daily").cast("double").alias("daily_amount"),
        F.sum("daily").over(running).cast("double").alias("cumulative_amount"),
    )


def dormant_households(tables: CaseTables, as_of: dt.date = dt.date(2021, 12, 31), window_days: int = 90) -> DataFrame:
    """Households that saved before ``as_of`` but not in the last ``window_days`` days."""
    d = date_literal(as_of)
    last = (
        saving_facts(tables)
        .where(F.col("report_date") <= d)
        .groupBy("trackedentityinstanceid")
        .agg(F.max("report_date").alias("last_saving_date"))
    )
    return last.where(F.col("last_saving_date") <= F.date_sub(d, window_days)).select(
        "trackedentityinstanceid",
        "last_saving_date",
        F.datediff(d, F.col("last_saving_date")).cast("int").alias("days_since"),
    )


def household_loan_balance(tables: CaseTables, as_of: dt.date = dt.date(2021, 12, 31)) -> DataFrame:
    """Borrowed, repaid and outstanding balance per household up to ``as_of``.

    Loans are parsed strictly (a malformed loan fails the job); repayments that are
    not numbers are skipped and counted in bad_repayments.
    """
    until = F.col("lastupdated") < F.date_add(date_literal(as_of), 1).cast("timestamp_ntz")
    rows = tables.trackedentitydatavalue.where(
        F.col("dataelementid").isin(LOAN, LOAN_REPAID) & F.col("lastupdated").isNotNull() & until
    )
    is_loan = F.col("dataelementid") == F.lit(LOAN)
    is_repaid = F.col("dataelementid") == F.lit(LOAN_REPAID)
    parsed = rows.select(
        "programstageinstanceid",
        "dataelementid",
        F.coalesce(
            parse_amount("value", is_loan, strict=True), parse_amount("value", is_repaid, strict=False)
        ).alias("amount"),
        (is_repaid & F.col("value").isNotNull() & ~is_decimal_text("value")).alias("bad"),
    )
    linked = link_to_households(parsed, tables.programstageinstance, tables.programinstance)
    agg = linked.groupBy("trackedentityinstanceid").agg(
        F.sum(F.when((F.col("dataelementid") == LOAN) & (F.col("amount") > 0), F.col("amount"))).alias("b"),
        F.sum(F.when((F.col("dataelementid") == LOAN_REPAID) & (F.col("amount") > 0), F.col("amount"))).alias("r"),
        F.count_if(F.col("bad")).alias("bad_repayments"),
    )
    zero = F.lit(0).cast("decimal(38,6)")
    return agg.select(
        "trackedentityinstanceid",
        F.coalesce("b", zero).cast("double").alias("borrowed"),
        F.coalesce("r", zero).cast("double").alias("repaid"),
        (F.coalesce("b", zero) - F.coalesce("r", zero)).cast("double").alias("balance"),
        F.col("bad_repayments").cast("long").alias("bad_repayments"),
    )


def savings_streaks(tables: CaseTables) -> DataFrame:
    """Longest run of consecutive saving months per household (gaps and islands)."""
    months = (
        saving_facts(tables)
        .select("trackedentityinstanceid", month_start("report_date").alias("month"))
        .distinct()
        .withColumn("_i", F.year("month") * 12 + F.month("month"))
    )
    w = Window.partitionBy("trackedentityinstanceid").orderBy("_i")
    runs = (
        months.withColumn("_island", F.col("_i") - F.row_number().over(w))
        .groupBy("trackedentityinstanceid", "_island")
        .agg(F.count(F.lit(1)).alias("_len"), F.min("month").alias("_start"))
    )
    return runs.groupBy("trackedentityinstanceid").agg(
        F.sum("_len").cast("int").alias("months_active"),
        F.max("_len").cast("int").alias("longest_streak"),
        F.min_by("_start", F.struct(-F.col("_len"), F.col("_start"))).alias("streak_start"),
    )


# ---------------------------------------------------------------------------
# Place-level measures
# ---------------------------------------------------------------------------


def active_households_per_month(tables: CaseTables) -> DataFrame:
    """Distinct saving households per (month, region) over all time."""
    months = saving_facts(tables).select(
        "trackedentityinstanceid", month_start("report_date").alias("month")
    ).distinct()
    regions = households(tables).select("trackedentityinstanceid", "region").distinct()
    return months.join(regions, "trackedentityinstanceid").groupBy("month", "region").agg(
        F.count(F.lit(1)).alias("active_households")
    )


def monthly_savings_by_vesa(tables: CaseTables) -> DataFrame:
    """Monthly savings and saving households per savings group, over all time."""
    per_household = (
        saving_facts(tables)
        .withColumn("month", month_start("report_date"))
        .groupBy("trackedentityinstanceid", "month")
        .agg(F.sum("amount").alias("amount"))
    )
    return (
        per_household.join(households(tables), "trackedentityinstanceid")
        .groupBy("month", *LEVEL_NAMES)
        .agg(
            _sum_double("amount", "saving_amount"),
            F.count_distinct("trackedentityinstanceid").alias("households"),
        )
    )


def _yearly_place_totals(tables: CaseTables) -> DataFrame:
    """(year, place names, saving, loan): both measures in one pass over the facts."""
    facts = positive_value_facts(
        tables.trackedentitydatavalue,
        tables.programstageinstance,
        tables.programinstance,
        [SAVING, LOAN],
        AllTime(),
        keep=("dataelementid",),
    )
    per_household = facts.groupBy(
        "trackedentityinstanceid", F.year("report_date").alias("year"), "dataelementid"
    ).agg(F.sum("amount").alias("amount"))
    placed = per_household.join(households(tables), "trackedentityinstanceid")
    return (
        placed.groupBy("year", *LEVEL_NAMES)
        .pivot("dataelementid", [SAVING, LOAN])
        .agg(F.sum("amount"))
        .select(
            F.col("year").cast("int").alias("year"),
            *LEVEL_NAMES,
            F.col(str(SAVING)).cast("double").alias("saving_amount"),
            F.col(str(LOAN)).cast("double").alias("loan_amount"),
        )
    )


def loan_to_saving_ratio_by_vesa(tables: CaseTables) -> DataFrame:
    """Per group and year: total loans, total savings and loans / savings."""
    t = _yearly_place_totals(tables)
    return t.withColumn("ratio", F.col("loan_amount") / F.col("saving_amount"))


def year_over_year_vesa_growth(tables: CaseTables) -> DataFrame:
    """Each group's yearly savings and their growth since the year before."""
    per_household = saving_facts(tables).groupBy("trackedentityinstanceid", F.year("report_date").alias("year")).agg(
        F.sum("amount").alias("amount")
    )
    t = (
        per_household.join(households(tables), "trackedentityinstanceid")
        .groupBy("year", *LEVEL_NAMES)
        .agg(F.sum("amount").cast("double").alias("saving_amount"))
    )
    w = Window.partitionBy(*LEVEL_NAMES).orderBy("year")
    previous = F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag("saving_amount").over(w))
    return t.withColumn("previous_amount", previous).withColumn(
        "growth", (F.col("saving_amount") - F.col("previous_amount")) / F.col("previous_amount")
    )


def yearly_totals_by_region(tables: CaseTables, years: Sequence[int] = range(2016, 2023)) -> DataFrame:
    """Total savings per region with one column per year, null in a year without savings."""
    year = F.year("report_date")
    per_household = (
        saving_facts(tables, Years(tuple(years)))
        .groupBy("trackedentityinstanceid", year.alias("year")).agg(F.sum("amount").alias("amount"))
    )
    placed = per_household.join(households(tables).select("trackedentityinstanceid", "region"), "trackedentityinstanceid")
    wide = placed.groupBy("region").pivot("year", list(years)).agg(F.sum("amount").cast("double"))
    return wide.select("region", *[F.col(str(y)).alias(f"y{y}") for y in years])


def region_share_of_savings(tables: CaseTables, year: int = 2018) -> DataFrame:
    """Each region's total savings in a year and its share of all regions."""
    per_region = savings_by_year(tables, year).groupBy("region").agg(F.sum("saving_amount").alias("saving_amount"))
    # One row per region: the window over all of them is small by construction.
    total = F.sum("saving_amount").over(Window.partitionBy())
    return per_region.select("region", "saving_amount", (F.col("saving_amount") / total).alias("share"))


def saving_amount_histogram(tables: CaseTables, year: int = 2018) -> DataFrame:
    """Report rows and their total per fixed saving-amount band (always seven rows)."""
    spark = tables.trackedentitydatavalue.sparkSession
    bounds = list(HISTOGRAM_BANDS)
    bands = spark.createDataFrame(
        [(lo, bounds[i + 1] if i + 1 < len(bounds) else None) for i, lo in enumerate(bounds)],
        "lower double, upper double",
    )
    amount = F.col("saving_amount")
    band = F.lit(None).cast("double")
    for lo in bounds:
        band = F.when(amount >= F.lit(lo), F.lit(lo)).otherwise(band)
    counted = (
        savings_by_year(tables, year)
        .select(band.alias("lower"), amount)
        .where(F.col("lower").isNotNull())
        .groupBy("lower")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum(amount).alias("total"))
    )
    # Seven fixed bands: a bounded broadcast.
    return (
        F.broadcast(bands)
        .join(counted, "lower", "left")
        .select("lower", "upper", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"), "total")
    )


def approx_distinct_households_by_region(tables: CaseTables, year: int = 2018, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct PSNP numbers per region in a year."""
    return savings_by_year(tables, year).groupBy("region").agg(
        F.approx_count_distinct("psnp_number", rsd).cast("long").alias("approx_households")
    )


def approx_saving_quantiles_by_region(tables: CaseTables, year: int = 2018, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of daily household savings per region."""
    q = F.percentile_approx("saving_amount", [0.5, 0.9], accuracy)
    return (
        savings_by_year(tables, year)
        .groupBy("region")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("region", "n", F.col("_q")[0].alias("median"), F.col("_q")[1].alias("p90"))
    )


def saving_outliers_by_vesa(tables: CaseTables, year: int = 2018, threshold: float = 5.0) -> DataFrame:
    """Daily household savings above group median + threshold * MAD of their group.

    Medians are exact (mean of the two middle values for an even count) and are
    found by a distributed sort, so a very large group needs no single big buffer.
    """
    # The report feeds four steps; it is stored once instead of recomputed by each.
    checkpoint_dir(tables.trackedentitydatavalue.sparkSession)
    report = savings_by_year(tables, year).checkpoint(eager=True)
    places = list(LEVEL_NAMES)
    medians = group_medians(report, places, "saving_amount", "group_median", tie_break=REPORT_KEYS)
    with_median = report.join(medians, places)
    deviations = with_median.withColumn("_dev", F.abs(F.col("saving_amount") - F.col("group_median")))
    mads = group_medians(deviations, places, "_dev", "group_mad", tie_break=REPORT_KEYS)
    return (
        with_median.join(mads, places)
        .where(
            (F.col("group_mad") > 0)
            & (F.col("saving_amount") > F.col("group_median") + F.lit(threshold) * F.col("group_mad"))
        )
        .select(*REPORT_KEYS, "saving_amount", "group_median", "group_mad")
    )


def savings_rollup_hierarchy(tables: CaseTables, year: int = 2018) -> DataFrame:
    """Savings of a year totalled at every level of the place tree (levels 1..6)."""
    # Summed per group first, so the rollup copies one row per group and not every report row.
    groups = savings_by_year(tables, year).groupBy(*LEVEL_NAMES).agg(
        F.sum("saving_amount").alias("saving_amount"), F.count(F.lit(1)).alias("report_rows")
    )
    levels = (
        groups.rollup(*LEVEL_NAMES)
        .agg(
            F.sum("saving_amount").alias("saving_amount"),
            F.sum("report_rows").alias("report_rows"),
            F.grouping_id().alias("_gid"),
        )
        .where(F.col("_gid") != F.lit(2 ** len(LEVEL_NAMES) - 1))
    )
    # grouping_id sets one bit per rolled-up column, so the level is 1 + kept columns.
    levels = levels.withColumn("level", (F.lit(1 + len(LEVEL_NAMES)) - F.bit_count("_gid")).cast("int"))
    # The grand total is summed from the region rows (one per region), so the report
    # is not scanned twice, and a global aggregate yields the row even when empty.
    regions = levels.where(F.col("level") == 2)
    total = regions.agg(
        F.sum("saving_amount").alias("saving_amount"),
        F.coalesce(F.sum("report_rows"), F.lit(0)).cast("long").alias("report_rows"),
    ).select(
        F.lit(1).alias("level"),
        *[F.lit(None).cast("string").alias(c) for c in LEVEL_NAMES],
        "saving_amount",
        "report_rows",
    )
    return levels.select("level", *LEVEL_NAMES, "saving_amount", "report_rows").unionByName(total)


def region_saving_trend_forecast(
    tables: CaseTables, last_month: dt.date = dt.date(2021, 12, 1), horizon: int = 3
) -> DataFrame:
    """Straight-line trend of each region's monthly savings, projected ``horizon`` months.

    Months without savings between a region's first month and ``last_month`` count
    as zero.  The least-squares fit uses five sums per region, so each region is one
    small aggregate however long its history.
    """
    m_last = F.trunc(date_literal(last_month), "month")
    facts = saving_facts(tables).withColumn("month", month_start("report_date")).where(F.col("month") <= m_last)
    per_household = facts.groupBy("trackedentityinstanceid", "month").agg(F.sum("amount").alias("amount"))
    monthly = (
        per_household.join(households(tables), "trackedentityinstanceid")
        .groupBy("region", "month")
        .agg(F.sum("amount").cast("double").alias("y"))
    )
    first = monthly.groupBy("region").agg(F.min("month").alias("first_month"))
    dense = first.select(
        "region",
        "first_month",
        F.explode(F.sequence("first_month", m_last, F.expr("INTERVAL 1 MONTH"))).alias("month"),
    )
    series = dense.join(monthly, ["region", "month"], "left").select(
        "region",
        F.months_between("month", "first_month").cast("double").alias("t"),
        F.coalesce("y", F.lit(0.0)).alias("y"),
        "first_month",
    )
    fit = (
        series.groupBy("region", "first_month")
        .agg(
            F.count(F.lit(1)).cast("double").alias("n"),
            F.sum("t").alias("st"),
            F.sum("y").alias("sy"),
            F.sum(F.col("t") * F.col("t")).alias("stt"),
            F.sum(F.col("t") * F.col("y")).alias("sty"),
            F.max("t").alias("t_last"),
        )
        .where(F.col("n") >= 2)
    )
    b = (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / (F.col("n") * F.col("stt") - F.col("st") ** 2)
    fit = fit.withColumn("slope", b).withColumn("intercept", (F.col("sy") - F.col("slope") * F.col("st")) / F.col("n"))
    ahead = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("k"))
    return ahead.select(
        "region",
        F.add_months(m_last, F.col("k")).alias("month"),
        (F.col("intercept") + F.col("slope") * (F.col("t_last") + F.col("k"))).alias("forecast"),
        "slope",
    )


def top_saving_households_per_region(tables: CaseTables, year: int = 2018, k: int = 10) -> DataFrame:
    """The k households with the largest savings in a year within each region.

    Totals are those of the yearly report's detail rows, so a household counts in every
    region that places it, and only if it has a PSNP row; of several numbers the smallest
    is shown.
    """
    totals = (
        saving_facts(tables, Year(year))
        .groupBy("trackedentityinstanceid")
        .agg(F.sum("amount").alias("amount"))
    )
    placed = (
        totals.join(households(tables), "trackedentityinstanceid")
        .groupBy("region", "trackedentityinstanceid")
        .agg(F.min("psnp_number").alias("psnp_number"), F.sum("amount").alias("amount"))
    )
    ranked = top_k_per_group(
        placed,
        ["region"],
        [F.col("amount").desc(), F.col("trackedentityinstanceid").asc()],
        k,
        salt_column="trackedentityinstanceid",
    )
    return ranked.select(
        "region", "rank", "trackedentityinstanceid", "psnp_number", F.col("amount").cast("double").alias("saving_amount")
    )


def stratified_household_sample(tables: CaseTables, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """A reproducible random sample of reported households, the same chance in every region.

    Each (region, household) pair of the household dimension is drawn on its own, by a
    seeded hash, so the draw needs no sort and does not depend on the other rows.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must be in [0, 1]")
    pairs = households(tables).select("region", "trackedentityinstanceid").distinct()
    draw = F.pmod(F.xxhash64("region", "trackedentityinstanceid", F.lit(seed)), F.lit(1 << 52)) / F.lit(float(1 << 52))
    return pairs.where(draw < fraction)


def vesa_saving_clusters(tables: CaseTables, k: int = 4, seed: int = 7) -> DataFrame:
    """Savings groups clustered (k-means) by monthly saving and lending behaviour.

    Features per group: mean monthly savings, mean monthly loans, share of months
    with savings, and loans as a share of loans and savings; standardised before
    clustering.
    """
    facts = positive_value_facts(
        tables.trackedentitydatavalue,
        tables.programstageinstance,
        tables.programinstance,
        [SAVING, LOAN],
        AllTime(),
        keep=("dataelementid",),
    )
    per_household = facts.groupBy(
        "trackedentityinstanceid", month_start("report_date").alias("month"), "dataelementid"
    ).agg(F.sum("amount").alias("amount"))
    monthly = (
        per_household.join(households(tables), "trackedentityinstanceid")
        .groupBy(*LEVEL_NAMES, "month")
        .pivot("dataelementid", [SAVING, LOAN])
        .agg(F.sum("amount").cast("double"))
    )
    s, lo = F.coalesce(F.col(str(SAVING)), F.lit(0.0)), F.coalesce(F.col(str(LOAN)), F.lit(0.0))
    features = monthly.groupBy(*LEVEL_NAMES).agg(
        F.avg(s).alias("mean_monthly_saving"),
        F.avg(lo).alias("mean_monthly_loan"),
        F.avg((s > 0).cast("double")).alias("saving_month_share"),
        (F.sum(lo) / (F.sum(lo) + F.sum(s))).alias("loan_share"),
    )
    names = ["mean_monthly_saving", "mean_monthly_loan", "saving_month_share", "loan_share"]
    # One small row per group; stored once so the scaler and the k-means passes do
    # not each recompute the whole fact pipeline.
    checkpoint_dir(tables.trackedentitydatavalue.sparkSession)
    features = features.checkpoint(eager=True)
    vec = VectorAssembler(inputCols=names, outputCol="_raw").transform(features)
    scaled = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True).fit(vec).transform(vec)
    model = KMeans(k=k, seed=seed, featuresCol="_features", predictionCol="cluster").fit(scaled)
    return model.transform(scaled).select(*LEVEL_NAMES, *names, F.col("cluster").cast("int"))


def loan_purpose_mix(tables: CaseTables) -> DataFrame:
    """Loan count and amount per (year, region, stated purpose).

    Loans meet their purpose and their event on the event id, so they move once for both.
    """
    loans = measure_values(tables.trackedentitydatavalue, LOAN)
    purposes = latest_value_per_element(tables.trackedentitydatavalue, {"purpose": LOAN_PURPOSE})
    purpose = F.lower(trimmed("purpose"))
    stated = loans.join(purposes, "programstageinstanceid", "left")
    tagged = link_to_households(stated, tables.programstageinstance, tables.programinstance).select(
        "trackedentityinstanceid",
        F.year("report_date").cast("int").alias("year"),
        F.when(purpose != "", purpose).alias("purpose"),
        "amount",
    )
    per_household = tagged.groupBy("trackedentityinstanceid", "year", "purpose").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount")
    )
    return (
        per_household.join(households(tables).select("trackedentityinstanceid", "region"), "trackedentityinstanceid")
        .groupBy("year", "region", "purpose")
        .agg(F.sum("n").cast("long").alias("loans"), _sum_double("amount"))
    )


def vesa_meeting_attendance(tables: CaseTables) -> DataFrame:
    """Monthly share of attendance answers that say the member attended, per group.

    Only 'true' and 'false' (any case, padded) are answers; repeated rows count.  Answers
    are summed per enrolment before they meet the households.
    """
    text = F.lower(trimmed("value"))
    answers = tables.trackedentitydatavalue.where(F.col("dataelementid") == ATTENDED).select("programstageinstanceid", text.alias("answer"))
    events = tables.programstageinstance.where(F.col("executiondate").isNotNull()).select(
        "programstageinstanceid", "programinstanceid", month_start("executiondate").alias("month")
    )
    counts = F.count_if(F.col("answer") == "true").alias("attended"), F.count_if(F.col("answer") == "false").alias("absent")
    return (
        answers.where(F.col("answer").isin("true", "false"))
        .join(events, "programstageinstanceid")
        .groupBy("programinstanceid", "month").agg(*counts)
        .join(tables.programinstance.select("programinstanceid", "trackedentityinstanceid"), "programinstanceid")
        .join(tables.trackedentityinstance.select("trackedentityinstanceid", "organisationunitid"), "trackedentityinstanceid")
        .groupBy("organisationunitid", "month")
        .agg(F.sum("attended").alias("attended"), F.sum("absent").alias("absent"))
        .withColumn("rate", F.col("attended") / (F.col("attended") + F.col("absent")))
    )


def loan_repayment_by_vesa(tables: CaseTables) -> DataFrame:
    """Per savings group and year: loans given, repayments received and their ratio.

    Loans are parsed strictly (a malformed loan fails the job); repayment entries
    that are not numbers are skipped and counted in bad_repayments.  Amounts follow
    the report rules: positive values only, joined through the household dimension.
    """
    values = tables.trackedentitydatavalue.where(
        F.col("dataelementid").isin(LOAN, LOAN_REPAID) & F.col("lastupdated").isNotNull()
    )
    is_loan = F.col("dataelementid") == F.lit(LOAN)
    is_repaid = F.col("dataelementid") == F.lit(LOAN_REPAID)
    parsed = values.select(
        "programstageinstanceid",
        "dataelementid",
        F.year("lastupdated").cast("int").alias("year"),
        F.coalesce(
            parse_amount("value", is_loan, strict=True), parse_amount("value", is_repaid, strict=False)
        ).alias("amount"),
        (is_repaid & F.col("value").isNotNull() & ~is_decimal_text("value")).alias("bad"),
    )
    linked = link_to_households(parsed, tables.programstageinstance, tables.programinstance)
    per_household = linked.groupBy("trackedentityinstanceid", "year").agg(
        F.sum(F.when(is_loan & (F.col("amount") > 0), F.col("amount"))).alias("b"),
        F.sum(F.when(is_repaid & (F.col("amount") > 0), F.col("amount"))).alias("r"),
        F.count_if("bad").alias("bad"),
        F.max((is_loan & (F.col("amount") > 0)).cast("int")).alias("borrower"),
    )
    grouped = (
        per_household.join(households(tables), "trackedentityinstanceid")
        .groupBy("year", *LEVEL_NAMES)
        .agg(
            F.sum("b").alias("b"),
            F.sum("r").alias("r"),
            F.sum("bad").cast("long").alias("bad_repayments"),
            F.count_distinct(F.when(F.col("borrower") == 1, F.col("trackedentityinstanceid"))).alias("borrowers"),
        )
    )
    return grouped.select(
        "year",
        *LEVEL_NAMES,
        F.col("b").cast("double").alias("borrowed"),
        F.col("r").cast("double").alias("repaid"),
        (F.col("r") / F.col("b")).cast("double").alias("repayment_ratio"),
        "borrowers",
        "bad_repayments",
    )


def fines_by_vesa(tables: CaseTables) -> DataFrame:
    """Monthly fines collected per savings group, with the entries that are not numbers.

    Fine amounts are often typed with separators or units ('5,000', '50 birr'); those
    entries are not guessed at but counted in unreadable, so the total is a lower
    bound that shows how much data entry needs fixing.
    """
    values = tables.trackedentitydatavalue.where(
        (F.col("dataelementid") == F.lit(FINE)) & F.col("lastupdated").isNotNull()
    )
    parsed = values.select(
        "programstageinstanceid",
        month_start("lastupdated").alias("month"),
        parse_amount("value", strict=False).alias("amount"),
        (F.col("value").isNotNull() & ~is_decimal_text("value")).alias("unreadable"),
    )
    linked = link_to_households(parsed, tables.programstageinstance, tables.programinstance)
    per_household = linked.groupBy("trackedentityinstanceid", "month").agg(
        F.sum(F.when(F.col("amount") > 0, F.col("amount"))).alias("amount"),
        F.count_if(F.col("amount") > 0).alias("fines"),
        F.count_if("unreadable").alias("unreadable"),
    )
    return (
        per_household.join(households(tables), "trackedentityinstanceid")
        .groupBy("month", *LEVEL_NAMES)
        .agg(
            F.sum("amount").cast("double").alias("fine_amount"),
            F.sum("fines").cast("long").alias("fines"),
            F.sum("unreadable").cast("long").alias("unreadable"),
        )
    )


def closed_unit_activity(tables: CaseTables) -> DataFrame:
    """Savings and loans recorded for households of a unit after the unit closed."""
    facts = positive_value_facts(
        tables.trackedentitydatavalue,
        tables.programstageinstance,
        tables.programinstance,
        [SAVING, LOAN],
        AllTime(),
        strict=False,
    )
    closed = tables.organisationunit.where(F.col("closeddate").isNotNull()).select(
        "organisationunitid", "closeddate"
    )
    homes = tables.trackedentityinstance.select("trackedentityinstanceid", "organisationunitid").join(
        closed, "organisationunitid"
    )
    return (
        facts.join(homes, "trackedentityinstanceid")
        .where(F.col("report_date") > F.col("closeddate"))
        .groupBy("trackedentityinstanceid", "organisationunitid", "closeddate")
        .agg(F.count(F.lit(1)).alias("values"), _sum_double("amount"))
    )


def moved_report_dates(tables: CaseTables) -> DataFrame:
    """How corrections move savings: (created year, report year) of values edited later."""
    rows = measure_values(tables.trackedentitydatavalue, SAVING, AllTime(), keep=("created",))
    moved = rows.where(F.col("report_date") != F.col("created").cast("date"))
    return moved.groupBy(
        F.year("created").cast("int").alias("created_year"),
        F.year("report_date").cast("int").alias("report_year"),
    ).agg(F.count(F.lit(1)).alias("values"), _sum_double("amount"))


def timestamp_text_prefix_count(tables: CaseTables, prefix: str = "2018") -> DataFrame:
    """Value rows whose last-update timestamp, as text, starts with ``prefix``.

    The text test cannot use scan statistics; where the prefix is a year, use
    :func:`in_period` with :class:`Year` instead, which selects the same rows.
    """
    text = F.col("lastupdated").cast("string")
    return (
        tables.trackedentitydatavalue.where(text.startswith(F.lit(prefix)))
        .groupBy("dataelementid")
        .agg(F.count(F.lit(1)).alias("rows"))
    )

