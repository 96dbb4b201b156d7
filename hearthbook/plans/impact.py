"""What lending does to saving: borrowers compared with similar households without a loan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthbook.operators.facts import daily_household_amounts, positive_value_facts
from hearthbook.plans.lending import EXACT
from hearthbook.schemas import LOAN, SAVING
from hearthbook.sources.tables import CaseTables

HOUSEHOLD = "trackedentityinstanceid"


def saved_within(savings: DataFrame, days: int) -> DataFrame:
    """Each household's savings over the last ``days`` days, as spans of days in which they don't change.

    ``savings`` has household, day (a number) and amount.  A saving counts from the day after
    it until ``days`` days after it.  Returns household, from, to and saved for the spans that
    hold savings; none is longer than ``days``.
    """
    one = F.lit(1)
    steps = savings.select("household", (F.col("day") + 1).alias("from"), "amount", one.alias("n")).union(
        savings.select("household", F.col("day") + days + 1, -F.col("amount"), -one)
    ).groupBy("household", "from").agg(F.sum("amount").alias("amount"), F.sum("n").alias("n"))
    in_order = Window.partitionBy("household").orderBy("from")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    return steps.select(
        "household", "from", (F.lead("from").over(in_order) - 1).alias("to"),
        F.sum("amount").over(so_far).cast(EXACT).alias("saved"), F.sum("n").over(so_far).alias("n"),
    ).where("n > 0").drop("n")


def _levels(days: int) -> Column:
    """Sizes of day blocks as powers of two, up to one that no span of ``days`` days can fill."""
    return F.explode(F.sequence(F.lit(0), F.lit(days.bit_length()))).alias("level")


def nearest_savers(wanted: DataFrame, spans: DataFrame, days: int) -> DataFrame:
    """For each row of ``wanted`` (household, place, day, saved) the household that had saved most nearly as much.

    ``spans`` has household, place, from, to and saved.  Spans are cut into aligned blocks of
    1, 2, 4... days, at most two of each size, and a day lies in one block of each size.  So a
    day meets every span that covers it by equal keys, and within a block a sort by amount
    finds the next smaller and larger one.  No pairs of households are compared.  Returns
    household, match and match_saved; ties go to the smallest id.
    """
    size = F.expr("shiftleft(1, level)")
    ends = spans.select("household", "place", "saved", "from", "to", _levels(days)).select(
        "household", "place", "saved", "level",
        F.expr("shiftright(`from` + shiftleft(1, level) - 1, level)").alias("low"),
        (F.floor((F.col("to") + 1) / size) - 1).cast("int").alias("high"),
    ).where("low <= high")
    # A block whose larger block is also covered is left to that one.
    cut = F.array(F.when(F.col("low") % 2 != 0, F.col("low")), F.when(F.col("high") % 2 == 0, F.col("high")))
    blocks = (
        ends.select("place", "level", F.explode(cut).alias("block"), "saved", "household").where("block is not null")
        .groupBy("place", "level", "block", "saved").agg(F.min("household").alias("other"))
    )
    asked = wanted.select("household", "place", "saved", "day", _levels(days)).select(
        "place", "level", F.expr("shiftright(day, level)").alias("block"), "saved", F.lit(None).cast("long").alias("other"), "household"
    )
    both = blocks.withColumn("household", F.lit(None).cast("long")).select(asked.columns).union(asked)
    block = Window.partitionBy("place", "level", "block")
    offer = F.when(F.col("other").isNotNull(), F.struct("saved", "other"))
    # Offers of the same amount count as smaller ones.
    smaller = block.orderBy("saved", F.col("household").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    larger = block.orderBy(F.desc("saved"), F.col("household").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    found = both.select(
        "household", "saved", F.last(offer, ignorenulls=True).over(smaller).alias("below"), F.last(offer, ignorenulls=True).over(larger).alias("above")
    ).where("household is not null")
    offers = found.select("household", "saved", F.explode(F.array("below", "above")).alias("offer")).where("offer is not null")
    nearest = F.min(F.struct(F.abs(F.col("offer.saved") - F.col("saved")), F.col("offer.other").alias("match"), F.col("offer.saved").alias("match_saved")))
    return offers.groupBy("household").agg(nearest.alias("_best")).select("household", "_best.match", "_best.match_saved")


def loan_effect_on_savings(tables: CaseTables, days: int = 180) -> DataFrame:
    """Savings of each borrower in the ``days`` days before and after its first loan, beside a similar household's.

    The match is the household of the same group that had saved most nearly as much in the
    days before, and had no loan until ``days`` days after.  effect is how much more the
    borrower's savings grew than those of its match.
    """
    events, enrolments = tables.programstageinstance, tables.programinstance
    homes = tables.trackedentityinstance.select(F.col(HOUSEHOLD).alias("household"), F.col("organisationunitid").alias("place"))
    day = F.unix_date("report_date").alias("day")
    savings = daily_household_amounts(tables.trackedentitydatavalue, events, enrolments, SAVING).select(
        F.col(HOUSEHOLD).alias("household"), day, F.col("amount").cast(EXACT).alias("amount")
    )
    loans = positive_value_facts(tables.trackedentitydatavalue, events, enrolments, LOAN).groupBy(F.col(HOUSEHOLD).alias("household")).agg(
        F.min(F.unix_date("report_date")).alias("loan")
    )

    def saved(after: bool) -> Column:
        first, last = (F.col("loan") + 1, F.col("loan") + days) if after else (F.col("loan") - days, F.col("loan") - 1)
        return F.coalesce(F.sum(F.when(F.col("day").between(first, last), F.col("amount"))), F.lit(0)).cast(EXACT)

    borrowers = (
        savings.join(loans, "household").groupBy("household", "loan").agg(saved(False).alias("before"), saved(True).alias("after"))
        .where("before > 0").join(homes, "household")
    )
    spans = saved_within(savings, days).join(loans, "household", "left").join(homes, "household").withColumn(
        "to", F.least("to", F.col("loan") - days - 1)
    ).where("`from` <= `to`")
    wanted = borrowers.select("household", "place", F.col("loan").alias("day"), F.col("before").alias("saved"))
    matches = nearest_savers(wanted, spans, days)
    later = (
        matches.join(borrowers.select("household", "loan"), "household")
        .join(savings.withColumnRenamed("household", "match"), "match", "left")
        .groupBy("household", "match", "match_saved").agg(saved(True).alias("match_after"))
    )
    effect = (F.col("after") - F.col("before")) - (F.col("match_after") - F.col("match_saved"))
    return borrowers.join(later, "household", "left").select(
        F.col("household").alias(HOUSEHOLD), F.date_from_unix_date("loan").alias("loan_date"),
        F.col("before").cast("double").alias("saved_before"), F.col("after").cast("double").alias("saved_after"),
        F.col("match").alias("match_id"), F.col("match_saved").cast("double").alias("match_before"),
        F.col("match_after").cast("double").alias("match_after"), effect.cast("double").alias("effect"),
    )
