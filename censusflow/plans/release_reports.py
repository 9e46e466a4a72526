"""What successive releases of the published files tell: changes, typing slips and breaks in growth."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from censusflow.operators.snapshot import join_back
from censusflow.plans.city_figures import AREA_SERIES, RECORD, merged_name, usual_readings, yearly_readings
from censusflow.sources.releases import RELEASE, Releases

RELEASED_RECORD = (*RECORD, "source_year")
STRETCH = 3  # readings of a stretch at least
STRETCH_COST = 0.01
PROVISIONAL = "Provisional figure"  # reliability, exactly
FINAL = "Final figure"  # how the reliability of final figures begins


def release_changes(releases: Releases) -> DataFrame:
    """Records that a release added, withdrew or corrected since the file's previous complete release.

    A record given several values counts with the greatest.  Every record is
    read once and compared by one aggregate: it is what its own release gives,
    and what was there before for the next one.

    Columns: file_name, release_no, the record, change, value_before, value_after.
    """
    order = releases.complete()
    first = order.join(order.select(F.col("next_release").alias(RELEASE)), RELEASE, "left_anti").select(F.col(RELEASE).alias("next_release"))
    given = releases.observations.join(order, RELEASE)
    sides = F.array(F.struct(F.col(RELEASE).alias("at"), F.lit(True).alias("after")), F.struct(F.col("next_release").alias("at"), F.lit(False).alias("after")))
    told = given.select(*RELEASED_RECORD, "value", F.explode(sides).alias("side")).select("side.*", *RELEASED_RECORD, "value").where("at is not null")
    after = F.col("after")
    compared = told.groupBy("at", *RELEASED_RECORD).agg(
        F.some(after).alias("is_there"), F.some(~after).alias("was_there"),
        F.max(F.when(~after, F.col("value"))).alias("value_before"), F.max(F.when(after, F.col("value"))).alias("value_after"))
    change = (F.when(~F.col("was_there"), "added").when(~F.col("is_there"), "withdrawn")
              .when(~F.col("value_before").eqNullSafe(F.col("value_after")), "corrected"))
    changed = compared.withColumn("change", change).where("change is not null")
    return (changed.join(first, changed["at"] == first["next_release"], "left_anti")
            .select("at.*", *RELEASED_RECORD, "change", "value_before", "value_after"))


def misspelled_cities(obs: DataFrame) -> DataFrame:
    """Pairs of city names in one country that a single typing slip turns into each other.

    A slip inserts, drops or replaces a character, or swaps two neighbours.  Each
    kind has an index that only such pairs share an entry of: names without one
    character, by its place, and names with two neighbours swapped.  So no other
    pairs are ever compared.  ``suspect`` is the name with fewer lines.

    Columns: country, city, suspect, city_lines, suspect_lines.
    """
    lines = obs.where("trim(city) != ''").groupBy("country", "city").agg(F.count("*").alias("lines"))
    # In a struct, null equals null when joined.
    names = lines.groupBy(F.struct("country").alias("land"), merged_name(F.col("city")).alias("name")).agg(F.sum("lines").alias("lines"))
    size = F.length("name")
    places = names.select("land", "name", F.explode(F.sequence(F.lit(1), size)).alias("place"))
    head, rest = F.substr("name", F.lit(1), F.col("place") - 1), F.substr("name", F.col("place") + 1)
    shorter = places.select("land", "name", "place", F.concat(head, rest).alias("entry"))
    own = names.select("land", F.col("name").alias("other"), F.col("name").alias("entry"))
    dropped = shorter.join(own, ["land", "entry"])
    replaced = shorter.join(shorter.withColumnRenamed("name", "other"), ["land", "place", "entry"]).where("name < other")
    pair = F.concat(F.substr("name", F.col("place") + 1, F.lit(1)), F.substr("name", F.col("place"), F.lit(1)))
    swapped = places.where(F.col("place") < size).select("land", "name", F.concat(head, pair, F.substr("name", F.col("place") + 2)).alias("entry"))
    swapped = swapped.join(own, ["land", "entry"]).where("name < other")
    pairs = dropped.select("land", "name", "other").unionByName(replaced.select("land", "name", "other")).unionByName(swapped.select("land", "name", "other"))
    pairs = pairs.select("land", F.least("name", "other").alias("a"), F.greatest("name", "other").alias("b")).distinct()
    counted = (pairs.join(names.select("land", F.col("name").alias("a"), F.col("lines").alias("a_lines")), ["land", "a"])
               .join(names.select("land", F.col("name").alias("b"), F.col("lines").alias("b_lines")), ["land", "b"]))
    a, b = F.struct(F.col("a").alias("name"), F.col("a_lines").alias("lines")), F.struct(F.col("b").alias("name"), F.col("b_lines").alias("lines"))
    more = F.col("a_lines") >= F.col("b_lines")
    found = counted.select("land.country", F.when(more, a).otherwise(b).alias("city"), F.when(more, b).otherwise(a).alias("suspect"))
    return found.select("country", F.col("city.name").alias("city"), F.col("suspect.name").alias("suspect"),
                        F.col("city.lines").alias("city_lines"), F.col("suspect.lines").alias("suspect_lines"))


def stretches(years: np.ndarray, values: np.ndarray) -> list[tuple[int, float]]:
    """The cut of a series into stretches of steady growth with the least squared
    errors plus a cost for each stretch: first place and slope of ln(value) of each.

    Of equally good cuts, the one with the earlier breaks counts."""
    n = len(years)
    if n < STRETCH:
        return []
    x, y = years - years[0] * 1.0, np.log(values) - np.log(values[0])
    sums = [np.concatenate([[0.0], np.cumsum(v)]) for v in (x, y, x * x, x * y, y * y)]
    start, end = np.arange(n)[:, None], np.arange(1, n + 1)[None, :]
    size = np.where(end - start >= STRETCH, end - start, np.nan)
    sx, sy, sxx, sxy, syy = (v[end] - v[start] for v in sums)
    slope = (sxy - sx * sy / size) / (sxx - sx * sx / size)
    error = np.maximum((syy - sy * sy / size) - slope * (sxy - sx * sy / size), 0) + STRETCH_COST
    best, after = np.full(n + 1, np.inf), np.zeros(n, int)  # the rest of the series from each place on
    best[n] = 0
    for i in range(n - STRETCH, -1, -1):
        for j in range(i + STRETCH, n + 1):
            cost = error[i, j - 1] + best[j]
            if cost < best[i] - 1e-10:
                best[i], after[i] = cost, j
    out, i = [], 0
    while i < n:
        out.append((i, float(slope[i, after[i] - 1])))
        i = int(after[i])
    return out


def growth_breaks(obs: DataFrame) -> DataFrame:
    """The years from which a city grew at another pace, with the yearly growth before and after in percent.

    Readings far from the series' median are left out.

    Columns: country, city, city_type, area, from_year, growth_before, growth_after.
    """
    @F.pandas_udf("array<struct<from_year: int, growth_before: double, growth_after: double>>")
    def breaks(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            out = []
            for readings in batch:
                years = np.array([r["year"] for r in readings], float)
                cut = stretches(years, np.array([r["value"] for r in readings], float))
                growth = [100 * float(np.expm1(slope)) for _, slope in cut]
                out.append([{"from_year": int(years[at]), "growth_before": growth[k], "growth_after": growth[k + 1]} for k, (at, _) in enumerate(cut[1:])])
            yield pd.Series(out)

    series = usual_readings(yearly_readings(obs.where("value > 0")))
    return series.select(*AREA_SERIES, F.explode(breaks("readings")).alias("found")).select(*AREA_SERIES, "found.*")


def provisional_accuracy(releases: Releases) -> DataFrame:
    """How far each country's provisional figures were off the final ones that replaced them, in percent.

    A record's provisional value is the first one that a file gives it as such; its
    final value is the first final one in a later release.  Records without both,
    or with one that isn't above 0, don't count.

    Columns: country, figures, revised (how many changed), mean_error, mean_abs_error.
    """
    key = ("file_name", *RELEASED_RECORD)
    # A record that a release gives several times counts with its greatest content.
    given = releases.observations.join(releases.complete(), RELEASE).groupBy(f"{RELEASE}.file_name", f"{RELEASE}.release_no", *RELEASED_RECORD).agg(
        F.max(F.struct("value", "reliability")).alias("content"))
    at, reliability = F.col("release_no"), F.col("content.reliability")
    begun = F.min(F.when(reliability == PROVISIONAL, at)).over(Window.partitionBy(*key))  # one row a release
    is_final = (at > F.col("begun")) & reliability.startswith(FINAL)
    records = given.withColumn("begun", begun).where("begun is not null").groupBy(*key).agg(
        F.max(F.when(at == F.col("begun"), F.col("content.value"))).alias("provisional"),
        F.min(F.when(is_final, F.struct("release_no", "content.value")))["value"].alias("final")).where("provisional > 0 and final > 0")
    error = 100 * (F.col("final") - F.col("provisional")).cast("double") / F.col("provisional").cast("double")
    return records.groupBy("country").agg(
        F.count("*").alias("figures"), F.count_if(F.col("final") != F.col("provisional")).alias("revised"),
        F.avg(error).alias("mean_error"), F.avg(F.abs(error)).alias("mean_abs_error"))
