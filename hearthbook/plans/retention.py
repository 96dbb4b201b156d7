"""Whether households keep saving: by enrolment cohort, and the risk that one stops."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.functions.periods import date_literal, ntz_literal
from hearthbook.operators.facts import positive_value_facts
from hearthbook.schemas import SAVING
from hearthbook.session import checkpoint_dir
from hearthbook.sources.tables import CaseTables

# Earlier reference days from which the risk of stopping is learned, one horizon apart.
PAST_PERIODS = 4


def _saving_facts(tables: CaseTables, values: DataFrame | None = None) -> DataFrame:
    rows = tables.trackedentitydatavalue if values is None else values
    return positive_value_facts(rows, tables.programstageinstance, tables.programinstance, SAVING)


def saving_retention_by_cohort(tables: CaseTables) -> DataFrame:
    """Share of each enrolment quarter's households that saved in every quarter since.

    A row stands for each quarter up to the latest saving of all, also where nobody saved.
    """
    checkpoint_dir(tables.trackedentitydatavalue.sparkSession)
    active = _saving_facts(tables).select("trackedentityinstanceid", F.trunc("report_date", "quarter").alias("quarter")).distinct().checkpoint()
    last = active.agg(F.max("quarter")).first()[0]
    members = tables.programinstance.groupBy("trackedentityinstanceid").agg(
        F.trunc(F.min("enrollmentdate").cast("date"), "quarter").alias("cohort")
    )
    quarters = lambda a, b: ((F.year(b) - F.year(a)) * 4 + F.quarter(b) - F.quarter(a)).cast("int")
    until = F.lit(last).cast("date")
    grid = (
        members.groupBy("cohort").agg(F.count("*").alias("households")).where(F.col("cohort") <= until)
        .withColumn("quarters_since", F.explode(F.sequence(F.lit(0), quarters("cohort", until))))
    )
    saved = active.join(members, "trackedentityinstanceid").groupBy("cohort", quarters("cohort", "quarter").alias("quarters_since")).agg(
        F.count("*").alias("savers")
    )
    return grid.join(saved, ["cohort", "quarters_since"], "left").select(
        "cohort", "quarters_since", "households", F.coalesce("savers", F.lit(0)).alias("savers"),
        (F.coalesce("savers", F.lit(0)) / F.col("households")).alias("share"),
    )


def household_dropout_risk(tables: CaseTables, day: dt.date = dt.date(2021, 6, 30), horizon: int = 180) -> DataFrame:
    """Households that saved in the last ``horizon`` days, with the probability that they stop.

    The probability is learned from the same households at earlier days, one horizon apart:
    what their saving looked like then, and whether they saved again in the horizon that
    followed and ended by ``day``.  Values last updated after ``day`` take no part in it;
    they only tell, in ``stopped``, who did stop.
    """
    checkpoint_dir(tables.trackedentitydatavalue.sparkSession)
    until = F.col("lastupdated") < ntz_literal(day + dt.timedelta(days=horizon + 1))
    days = _saving_facts(tables, tables.trackedentitydatavalue.where(until)).groupBy("trackedentityinstanceid", "report_date").agg(
        F.sum("amount").cast("double").alias("amount")
    )
    ago = F.date_diff(date_literal(day), F.col("report_date"))  # negative after the reference day
    views = []
    for period in range(PAST_PERIODS + 1):
        since = ago - period * horizon
        recent, known = (since >= 0) & (since < horizon), since >= 0
        views.append(
            F.struct(
                F.lit(period).alias("period"),
                F.min(F.when(known, since)).alias("last"),
                F.max(F.when(known, since)).alias("first"),
                F.count_if(known).alias("all_days"),
                F.count_if(recent).alias("days"),
                F.count_if(recent & (since < horizon // 3)).alias("late_days"),
                F.coalesce(F.sum(F.when(recent, F.col("amount"))), F.lit(0.0)).alias("amount"),
                (F.count_if((since < 0) & (since >= -horizon)) == 0).alias("stopped"),
            )
        )
    seen = days.groupBy("trackedentityinstanceid").agg(F.array(*views).alias("views"))
    rows = seen.select("trackedentityinstanceid", F.inline("views")).where("days > 0")
    usual_gap = (F.col("first") - F.col("last") + 1) / F.col("all_days")
    signs = {
        "_last": F.log1p("last"), "_overdue": F.log1p(F.col("last") / usual_gap), "_gap": F.log1p(usual_gap), "_days": F.log1p("days"),
        "_late": F.log1p("late_days"), "_first": F.log1p("first"), "_amount": F.log1p("amount"), "_far": F.col("last") / horizon,
    }
    described = VectorAssembler(inputCols=list(signs), outputCol="signs").transform(rows.withColumns(signs)).select(
        "trackedentityinstanceid", "period", "signs", "stopped"
    ).checkpoint()
    now, past = described.where("period = 0"), described.where("period > 0").withColumn("label", F.col("stopped").cast("double"))
    if past.isEmpty():
        return now.select("trackedentityinstanceid", F.lit(0.5).alias("risk"), "stopped")
    model = LogisticRegression(featuresCol="signs", labelCol="label", regParam=0.001, maxIter=50).fit(past)
    risk = vector_to_array("probability")[1].alias("risk")
    return model.transform(now).select("trackedentityinstanceid", risk, "stopped")
