"""Which documents will lapse, that is pass their review date without a new one.

A case is a document with a review date that some snapshot showed in time. Its outcome
comes from the first snapshot after that date that lists the document: lapsed, if the review date
there is still no later one. A logistic regression learns from the outcomes known before a cutoff
how a document's own record and its unit's habits tell what comes next.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regwatch.functions.classes import VALID
from regwatch.operators.current import snapshots

DOCUMENT = ["unit_id", "doc_code"]
FEATURES = ["own_share", "own_cases", "last_lapsed", "unit_share", "unit_delay"]


def listed_once(clean: DataFrame) -> DataFrame:
    """Documents by snapshot: those with a code, listed once there, and with a review date."""
    listed = clean.where("doc_code is not null").groupBy("upload_id", "doc_code").agg(F.count("*").alias("_n"), F.max("review_date").alias("review_date"))
    once = listed.where("_n = 1 and review_date is not null").drop("_n")
    return once.join(snapshots(clean).withColumnRenamed("as_of", "day"), "upload_id")


def renewal_cases(clean: DataFrame) -> DataFrame:
    """Every case: unit, code and ``due``, the day it was first shown, and the day and ``lapsed`` of its outcome, null if not known yet."""
    shown = listed_once(clean).select(*DOCUMENT, "day", "upload_id", "review_date")
    cases = shown.where("day <= review_date").groupBy(*DOCUMENT, F.col("review_date").alias("due")).agg(F.min("day").alias("first_shown"))
    # going back in time, the last snapshot met before a case is the first one after its date
    events = cases.withColumns({"_at": F.col("due"), "_case": F.lit(1)}).unionByName(
        shown.select(*DOCUMENT, F.col("day").alias("_at"), F.lit(0).alias("_case"), "upload_id", F.struct("day", "review_date").alias("_snapshot")), allowMissingColumns=True
    )
    back = Window.partitionBy(*DOCUMENT).orderBy(F.desc("_at"), F.desc("_case"), F.desc("upload_id")).rowsBetween(Window.unboundedPreceding, 0)
    found = events.withColumn("_next", F.last("_snapshot", ignorenulls=True).over(back)).where("_case = 1")
    return found.select(*DOCUMENT, "due", "first_shown", F.col("_next.day").alias("outcome_day"), (F.col("_next.review_date") <= F.col("due")).alias("lapsed"))


def _with_features(cases: DataFrame, known: DataFrame) -> DataFrame:
    """Features of each case from the outcomes (``lapsed``, null if not to be used) of the document's earlier cases, and of its unit's ``known`` ones."""
    earlier = Window.partitionBy(*DOCUMENT).orderBy("due").rowsBetween(Window.unboundedPreceding, -1)
    lapsed = F.col("lapsed").cast("double")
    units = known.groupBy("unit_id").agg(
        ((F.sum(lapsed) + 5) / (F.count("*") + 10)).alias("unit_share"), F.log1p(F.avg(F.datediff("outcome_day", "due"))).alias("unit_delay")
    )
    own = cases.withColumns({
        "own_cases": F.count(lapsed).over(earlier).cast("double"),
        "own_share": (F.coalesce(F.sum(lapsed).over(earlier), F.lit(0.0)) + 0.5) / (F.count(lapsed).over(earlier) + 1),
        "last_lapsed": F.coalesce(F.last(lapsed, ignorenulls=True).over(earlier), F.lit(0.5)),
    })
    return own.join(units, "unit_id", "left").fillna({"unit_share": 0.5, "unit_delay": 0.0}).withColumn("own_cases", F.log1p("own_cases"))


class RenewalRiskModel:
    """The risk of lapse learned from cases whose outcome was known before ``cutoff``."""

    def __init__(self, cases: DataFrame, cutoff: _dt.date):
        self.known = cases.where(F.col("outcome_day") < F.lit(cutoff))
        self.share = self.known.agg(F.avg(F.col("lapsed").cast("double"))).first()[0]
        self.assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
        self.model = None
        if self.share not in (None, 0.0, 1.0):
            rows = self.assembler.transform(_with_features(self.known, self.known)).withColumn("label", F.col("lapsed").cast("double"))
            self.model = LogisticRegression(regParam=0.001).fit(rows.select("features", "label"))

    def score(self, cases: DataFrame) -> DataFrame:
        """``cases`` with their ``risk``. Outcomes that are null there are not used. Without both outcomes to learn from, all risks are alike."""
        if self.model is None:
            return cases.withColumn("risk", F.lit(0.5 if self.share is None else self.share))
        scored = self.model.transform(self.assembler.transform(_with_features(cases, self.known)))
        return scored.select(*cases.columns, vector_to_array("probability")[1].alias("risk"))


def judged_risks(cases: DataFrame, model: RenewalRiskModel, cutoff: _dt.date) -> DataFrame:
    """The cases due from ``cutoff`` on, shown before it, whose outcome is known by now, with the risk as it could be told at the cutoff."""
    day = F.lit(cutoff)
    then = cases.withColumns({"_outcome": F.col("lapsed"), "lapsed": F.when(F.col("outcome_day") < day, F.col("lapsed"))})
    asked = (F.col("due") >= day) & (F.col("first_shown") < day) & F.col("_outcome").isNotNull()
    return model.score(then).where(asked).select(*DOCUMENT, "due", F.col("_outcome").alias("lapsed"), "risk")


def current_risks(register: DataFrame, cases: DataFrame, model: RenewalRiskModel) -> DataFrame:
    """The risk of every valid document of the current registers with a code and a review date, by all outcomes known now."""
    valid = register.where((F.col("status") == VALID) & F.col("doc_code").isNotNull() & F.col("review_date").isNotNull())
    documents = valid.select(*DOCUMENT, F.col("review_date").alias("due")).distinct()
    settled = cases.where("lapsed is not null").select(*DOCUMENT, "due", "lapsed", F.lit(False).alias("_asked"))
    scored = model.score(settled.unionByName(documents.withColumns({"lapsed": F.lit(None).cast("boolean"), "_asked": F.lit(True)})))
    return scored.where("_asked").select(*DOCUMENT, "due", "risk")
