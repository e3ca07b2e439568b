"""How days supply of a generic goes with payments for it, other things held equal.

Two views of the analysis set: a regression with one constant per provider and
per year, and a comparison of paid providers with unpaid ones alike in
specialty, gender and enumeration year.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxpanel import constants as C
from rxpanel.functions.columns import enumeration_year, generics_named
from rxpanel.operators.dedupe import keep_max
from rxpanel.operators.welch import welch_test
from rxpanel.plans.claims import glp1_extract
from rxpanel.plans.panel import stored_analysis_set
from rxpanel.plans.providers import latest_snapshot
from rxpanel.plans.study_tables import with_every
from rxpanel.sources.files import write_checkpoint
from rxpanel.sources.tables import Tables

PANEL_YEARS = range(C.PANEL_START, C.PANEL_END + 1)


def year_effects(centred: DataFrame, years: list[str], values: list[str]) -> DataFrame:
    """Per generic and value, the least-squares coefficients of the year columns.

    Spark sums the cross products; what is solved here is one matrix of
    years x years per generic, whatever the number of providers.
    """
    def products(right: list[str]) -> list:
        return [F.sum(F.col(a) * F.col(b)) for a in years for b in right]

    sums = centred.groupBy("gnrc_name").agg(F.array(*products(years)).alias("yy"), F.array(*products(values)).alias("yv"))
    solved = []
    for row in sums.collect():
        left = np.array(row.yy).reshape(len(years), len(years))
        right = np.array(row.yv).reshape(len(years), len(values))
        # The year columns add up to a constant, so one of them is redundant.
        effects = np.linalg.pinv(left, rcond=1e-10, hermitian=True) @ right
        solved.append((row.gnrc_name, *effects.T.tolist()))
    types = ", ".join(f"{v}_effects array<double>" for v in values)
    return F.broadcast(centred.sparkSession.createDataFrame(solved, f"gnrc_name string, {types}"))


def payment_regression(observations: DataFrame) -> DataFrame:
    """Regress ``days`` on ``paid`` per generic, with constants per npi and year.

    ``observations`` has one row per (gnrc_name, npi, year). Days and payments
    are first freed of the provider and year constants; the estimate is the
    slope between what is left of them. Errors are clustered by provider.
    """
    provider = Window.partitionBy("gnrc_name", "npi")
    years = [f"y{y}" for y in PANEL_YEARS]
    dummies = {f"y{y}": (F.col("year") == y).cast("double") for y in PANEL_YEARS}
    full = observations.withColumns(dummies)
    centred = full.select("gnrc_name", "npi", F.col("paid").alias("is_paid"), *[
        (F.col(c) - F.avg(c).over(provider)).alias(c) for c in [*years, "paid", "days"]])
    effects = year_effects(centred, years, ["paid", "days"])

    def left_of(value: str):
        explained = sum((F.col(y) * F.col(f"{value}_effects")[i] for i, y in enumerate(years)), F.lit(0.0))
        return F.col(value) - explained

    rest = centred.join(effects, "gnrc_name").withColumns({"r": left_of("paid"), "s": left_of("days")})
    per_provider = rest.groupBy("gnrc_name", "npi").agg(
        F.count(F.lit(1)).alias("n"), F.sum("is_paid").alias("n_paid"),
        F.sum(F.col("r") * F.col("r")).alias("rr"), F.sum(F.col("r") * F.col("s")).alias("rs"))
    total = F.sum("rr")
    slopes = per_provider.groupBy("gnrc_name").agg(
        # Rounding leaves tiny remainders where the constants explain all payments.
        F.when(total > 1e-9, F.sum("rs") / total).alias("estimate"))
    scores = per_provider.join(F.broadcast(slopes), "gnrc_name").withColumn(
        "score", F.col("rs") - F.col("estimate") * F.col("rr"))
    return with_every(scores, gnrc_name=C.STUDIED_GENERICS).groupBy("gnrc_name").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_obs"),
        F.coalesce(F.sum("n_paid"), F.lit(0)).cast("bigint").alias("n_paid"),
        F.count("npi").alias("n_providers"),
        F.max("estimate").alias("estimate"),
        F.when(F.max("estimate").isNotNull(),
               F.sqrt(F.sum(F.col("score") * F.col("score"))) / F.sum("rr")).alias("std_error"))


def matched_comparison(providers: DataFrame) -> DataFrame:
    """Days supply of paid providers minus that of unpaid providers like them.

    ``providers`` has one row per (gnrc_name, npi) with days, paid, and the
    columns classification, pgender and enu_year that alike providers share.
    Sums per group of alike providers suffice, so no pairs are formed.
    """
    alike = ["classification", "pgender", "enu_year"]
    usable = F.col("classification").isNotNull() & F.col("pgender").isin("M", "F") & F.col("enu_year").isNotNull()
    paid = F.col("paid") == 1
    groups = providers.withColumn("usable", F.coalesce(usable, F.lit(False))).groupBy("gnrc_name", "usable", *alike).agg(
        F.count_if(paid).alias("p"), F.count_if(~paid).alias("u"),
        F.coalesce(F.sum(F.when(paid, F.col("days"))), F.lit(0.0)).alias("paid_days"),
        F.coalesce(F.sum(F.when(~paid, F.col("days"))), F.lit(0.0)).alias("unpaid_days"))
    matched = F.col("usable") & (F.col("p") > 0) & (F.col("u") > 0)

    def total(value, condition=F.lit(True)):
        return F.coalesce(F.sum(F.when(condition, value)), F.lit(0))

    excess = F.col("paid_days") - F.col("p") * F.try_divide("unpaid_days", "u")
    return with_every(groups, gnrc_name=C.STUDIED_GENERICS).groupBy("gnrc_name").agg(
        total(F.col("p"), matched).alias("n_paid"),
        total(F.col("u"), matched).alias("n_unpaid"),
        total(F.col("p") + F.col("u"), ~matched).alias("n_unmatched"),
        (F.try_divide(F.sum("paid_days"), F.sum("p"))
         - F.try_divide(F.sum("unpaid_days"), F.sum("u"))).alias("diff_raw"),
        F.try_divide(F.sum(F.when(matched, excess)), F.sum(F.when(matched, F.col("p")))).alias("diff_matched"))


def provider_outcomes(tables: Tables) -> DataFrame:
    """Days supply of each GLP-1 prescriber for each studied generic, and whether a payment to them ever named it.

    Prescribers, prescribing and payments are stacked and meet in one grouping, which
    reduces a recipient with very many payments before the exchange.
    """
    extract = glp1_extract(tables.partd_claims())
    studied = F.col("gnrc_name").isin(*C.STUDIED_GENERICS)
    everyone = extract.select("npi", F.explode(F.array(*map(F.lit, C.STUDIED_GENERICS))).alias("gnrc_name"), F.lit(True).alias("known"))
    days = extract.where(studied & F.col("year").between(C.PANEL_START, C.PANEL_END)).select("npi", "gnrc_name", F.col("tot_day_suply").alias("days"))
    paid = tables.op_payments().select(F.col("covered_recipient_npi").alias("npi"), F.lit(1).alias("paid"),
                                       F.explode(generics_named(C.PAYMENT_NAME_COLUMNS)).alias("gnrc_name")).where(studied)
    stacked = everyone.unionByName(days, allowMissingColumns=True).unionByName(paid, allowMissingColumns=True)
    return stacked.where("npi is not null").groupBy("npi", "gnrc_name").agg(
        F.coalesce(F.sum("days"), F.lit(0.0)).alias("days"), F.coalesce(F.max("paid"), F.lit(0)).alias("paid"),
        F.max("known").alias("known")).where("known").drop("known")


def latest_known_traits(snapshots: DataFrame) -> DataFrame:
    """Each provider's latest known classification, gender and enumeration year, each on its own."""
    values = {"classification": F.col("classification"), "pgender": F.when(F.col("pgender").isin("M", "F"), F.col("pgender")),
              "enu_year": enumeration_year("enumeration_date")}
    latest = [F.min(F.when(v.isNotNull(), F.struct(-F.col("year"), -F.coalesce("month", F.lit(-1)), v.alias("value"))))["value"].alias(c)
              for c, v in values.items()]
    return snapshots.groupBy("npi").agg(*latest)


def chances(x: np.ndarray, paid: np.ndarray, unpaid: np.ndarray) -> np.ndarray:
    """Chance of being paid in each cell, logistic in the columns of ``x``, the first of which is the constant.

    Newton steps, halved until they help, maximise the log-likelihood minus half the
    sum of the squared coefficients other than the constant's.
    """
    penalty = np.r_[0.0, np.ones(x.shape[1] - 1)]

    def target(b: np.ndarray) -> float:
        z = x @ b
        return -(paid * np.logaddexp(0, -z) + unpaid * np.logaddexp(0, z)).sum() - (penalty * b * b).sum() / 2

    b = np.zeros(x.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-(x @ b)))
        slope = x.T @ (paid - (paid + unpaid) * p) - penalty * b
        bend = (x * ((paid + unpaid) * p * (1 - p))[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.lstsq(bend, slope, rcond=None)[0]
        while target(b + step) < target(b) and np.abs(step).max() > 1e-12:
            step /= 2
        b += step
        if np.abs(step).max() < 1e-10:
            break
    return 1 / (1 + np.exp(-(x @ b)))


def weighted_comparison(providers: DataFrame) -> DataFrame:
    """Days supply of paid providers against unpaid ones, weighted to resemble them.

    ``providers`` has one row per (gnrc_name, npi) with days, paid, classification, pgender
    and enu_year. The chance of being paid depends on the last three only, so Spark
    reduces providers to one row per combination; each generic is fitted on these.
    """
    kind = ["gnrc_name", "classification", "pgender", "enu_year"]
    paid = F.col("paid") == 1
    cells = providers.where("classification is not null and pgender is not null and enu_year is not null").groupBy(*kind).agg(
        F.count_if(paid).alias("p"), F.count_if(~paid).alias("u"), F.coalesce(F.sum(F.when(paid, F.col("days"))), F.lit(0.0)).alias("p_days"),
        F.coalesce(F.sum(F.when(~paid, F.col("days"))), F.lit(0.0)).alias("u_days"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(kind[1:], ignore_index=True)
        p, u = rows["p"].to_numpy(float), rows["u"].to_numpy(float)
        raw = weighted = effective = None
        if p.sum() and u.sum():
            classes = pd.get_dummies(rows["classification"], dtype=float).to_numpy()
            x = np.column_stack([np.ones(len(rows)), classes, rows["pgender"] == "M", (rows["enu_year"] - 2000) / 10])
            chance = chances(x, p, u)
            w = chance / (1 - chance)
            mean = rows["p_days"].sum() / p.sum()
            raw, weighted = mean - rows["u_days"].sum() / u.sum(), mean - (w @ rows["u_days"]) / (w @ u)
            effective = (w @ u) ** 2 / (w * w @ u)
        return pd.DataFrame([(rows["gnrc_name"][0], p.sum(), u.sum(), raw, weighted, effective)], columns=names)

    names = ["gnrc_name", "n_paid", "n_unpaid", "diff_raw", "diff_weighted", "n_effective"]
    fitted = cells.groupBy("gnrc_name").applyInPandas(compare, "gnrc_name string, n_paid long, n_unpaid long, diff_raw double, "
                                                               "diff_weighted double, n_effective double")
    return with_every(fitted, gnrc_name=C.STUDIED_GENERICS).groupBy("gnrc_name").agg(
        *[F.coalesce(F.max(c), F.lit(0)).alias(c) for c in names[1:3]], *[F.max(c).alias(c) for c in names[3:]])


PERMUTATIONS, SHARES = 2000, 8


def permutation_test(outcomes: DataFrame, groups: list[str]) -> DataFrame:
    """Welch and permutation tests of ``days`` between paid and unpaid rows of each ``gnrc_name``.

    Who was paid is drawn anew ``PERMUTATIONS`` times, always as many as there are. Rows
    with equal days are alike, so what is drawn is how many of each kind are paid. The
    draws are spread over tasks and seeded by group and share: every run gives the same.
    """
    kinds = outcomes.groupBy("gnrc_name", "days").agg(F.count(F.lit(1)).alias("n"), F.sum("paid").alias("paid"))
    shares = kinds.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))

    def draw(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("days")
        days, n, paid = rows["days"].to_numpy(), rows["n"].to_numpy(), rows["paid"].to_numpy()
        name, share = rows["gnrc_name"].iloc[0], int(rows["share"].iloc[0])
        far = 0
        if 0 < paid.sum() < n.sum():
            random = np.random.default_rng([zlib.crc32(name.encode()), share])
            # With the sizes fixed, the sum of paid days decides the difference.
            usual = (n @ days) * paid.sum() / n.sum()
            observed = abs(paid @ days - usual)
            slack = 1e-9 * max(1.0, np.abs(days).max() * paid.sum())
            for _ in range(PERMUTATIONS // SHARES):
                drawn = random.multivariate_hypergeometric(n, paid.sum(), method="marginals")
                far += abs(drawn @ days - usual) >= observed - slack
        return pd.DataFrame({"gnrc_name": [name], "far": [int(far)]})

    drawn = shares.groupBy("gnrc_name", "share").applyInPandas(draw, "gnrc_name string, far long").groupBy("gnrc_name").agg(F.sum("far").alias("far"))
    tests = welch_test(with_every(outcomes, gnrc_name=groups), "days", "paid", by=["gnrc_name"])
    both = (F.col("n_a") > 0) & (F.col("n_b") > 0)
    return tests.join(drawn, "gnrc_name", "left").select(
        "gnrc_name", F.col("n_a").alias("n_paid"), F.col("n_b").alias("n_unpaid"), "diff", F.col("p").alias("p_welch"),
        F.when(both, F.col("far") / PERMUTATIONS).alias("p_permutation"))


# ---------------------------------------------------------------- jobs

def days_supply_payment_regression(spark: SparkSession, base: str) -> DataFrame:
    """Change in a provider's yearly days supply of a generic in years with a payment for it."""
    return payment_regression(stored_analysis_set(spark, base).groupBy("gnrc_name", "npi", "year").agg(
        F.sum("tot_day_suply").alias("days"), F.max("payment_encounter").alias("paid")))


def matched_days_supply_comparison(spark: SparkSession, base: str) -> DataFrame:
    """Days supply of paid providers against unpaid ones alike in specialty, gender and enumeration year."""
    days = stored_analysis_set(spark, base).groupBy("gnrc_name", "npi").agg(
        F.sum("tot_day_suply").alias("days"), F.max("payment_encounter").alias("paid"))
    latest = keep_max(latest_snapshot(Tables(spark, base).npi_snapshots()), ["npi"], [F.col("year")])
    traits = latest.select("npi", "classification", "pgender", enumeration_year("enumeration_date").alias("enu_year"))
    return matched_comparison(days.join(traits, "npi", "left"))


def propensity_weighted_comparison(spark: SparkSession, base: str) -> DataFrame:
    """Days supply of paid providers against unpaid ones weighted to resemble them in specialty, gender and experience."""
    t = Tables(spark, base)
    return weighted_comparison(provider_outcomes(t).join(latest_known_traits(t.npi_snapshots()), "npi"))


def days_supply_permutation_test(spark: SparkSession, base: str) -> DataFrame:
    """Difference in days supply between paid and unpaid providers, tested by drawing anew who was paid."""
    each = provider_outcomes(Tables(spark, base))
    together = each.groupBy("npi").agg(F.sum("days").alias("days"), F.max("paid").alias("paid")).withColumn("gnrc_name", F.lit("ALL"))
    return permutation_test(write_checkpoint(each.unionByName(together), "provider_outcomes"), [*C.STUDIED_GENERICS, "ALL"])
