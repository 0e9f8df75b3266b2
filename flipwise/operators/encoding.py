"""Location features learned from listings and applied to other tables.

* rare-category grouping: categories with more than ``threshold`` counted rows
  keep their name, the rest become ``'outros'``;
* location profile: per category, the means of rooms, garages, floor area,
  price and time on market;
* :class:`LocationEncoder`: both of the above learned on a fit table and
  attached to any table by the raw category (a pyspark-style fit/transform
  pair; rows of the scored table never influence the lookup);
* share-based merging of categories under 1 % into ``'Other'``.

Every lookup is computed from one aggregation of the fit rows and has one row
per category, so it is small; it is broadcast behind a measured row count.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .joins import broadcast_checked

OTHERS = "outros"
PROFILE_MEASURES = [("rooms", "room"), ("garages", "garages"), ("useful_area", "useful_area"),
                    ("value", "value"), ("time_on_market", "time_on_market")]


def profile_names(variable: str) -> list[str]:
    """Output names of the profile means for a grouping column ``variable``."""
    return [f"{prefix}_{variable}" for _, prefix in PROFILE_MEASURES]


def category_counts(rows: DataFrame, key: str, count_col: str = "sold") -> DataFrame:
    """Per non-null ``key``: number of rows whose ``count_col`` is not null."""
    return (rows.where(F.col(key).isNotNull())
            .groupBy(key).agg(F.count(count_col).alias(f"{key}_count")))


def categ_column(key: str, count: Column, threshold: int) -> Column:
    return F.when(count > F.lit(threshold), F.col(key)).otherwise(F.lit(OTHERS))


def rare_grouping(rows: DataFrame, key: str = "bairro", threshold: int = 50,
                  count_col: str = "sold") -> DataFrame:
    """One row per category: ``{key}``, ``{key}_count`` and ``{key}_categ``."""
    counts = category_counts(rows, key, count_col)
    return counts.withColumn(f"{key}_categ", categ_column(key, F.col(f"{key}_count"), threshold))


def partial_sums(rows: DataFrame, key: str, count_col: str, group_extra: Sequence[str] = ()) -> DataFrame:
    """Per (extra keys, category): counted rows and sum/count of each measure."""
    aggs = [F.count(count_col).alias("_n_known")]
    for measure, _ in PROFILE_MEASURES:
        aggs.append(F.sum(F.col(measure).cast("double")).alias(f"_s_{measure}"))
        aggs.append(F.count(measure).alias(f"_c_{measure}"))
    return rows.where(F.col(key).isNotNull()).groupBy(*group_extra, key).agg(*aggs)


def assign_groups(sums: DataFrame, key: str, threshold: int) -> DataFrame:
    return sums.withColumn(f"{key}_categ", categ_column(key, F.col("_n_known"), threshold))


def profile_from_sums(mapped: DataFrame, key: str, group_extra: Sequence[str] = ()) -> DataFrame:
    """Profile means per category group, from per-category partial sums."""
    categ = f"{key}_categ"
    aggs = [F.try_divide(F.sum(f"_s_{measure}"), F.sum(f"_c_{measure}")).alias(f"{prefix}_{categ}")
            for measure, prefix in PROFILE_MEASURES]
    return mapped.groupBy(*group_extra, categ).agg(*aggs)


def lookup_from_sums(sums: DataFrame, key: str, threshold: int, group_extra: Sequence[str] = ()) -> DataFrame:
    """Category mapping and profile from per-category partial sums (small input)."""
    categ = f"{key}_categ"
    mapped = assign_groups(sums, key, threshold)
    profile = profile_from_sums(mapped, key, group_extra)
    return mapped.select(*group_extra, key, F.col("_n_known").alias(f"{key}_count"), categ) \
        .join(profile, [*group_extra, categ], "inner")


def location_profile(rows: DataFrame, key: str = "bairro", threshold: int = 50,
                     count_col: str = "sold") -> DataFrame:
    """Per ``{key}_categ``: mean rooms, garages, area, value and time on market.

    Computed from a single aggregation by raw category followed by a re-grouping
    of that small table, so the fit rows are scanned once.
    """
    mapped = assign_groups(partial_sums(rows, key, count_col), key, threshold)
    return profile_from_sums(mapped, key)


@dataclass
class LocationEncoderModel:
    """Fitted lookup: raw category -> category group and its profile means."""

    key: str
    lookup: DataFrame

    @property
    def output_columns(self) -> list[str]:
        categ = f"{self.key}_categ"
        return [categ, *profile_names(categ)]

    def transform(self, df: DataFrame, keep_key: bool = False) -> DataFrame:
        """Attach group and profile; rows with a NULL or unseen category drop."""
        side = broadcast_checked(self.lookup.select(self.key, *self.output_columns))
        out = df.join(side, self.key, "inner")
        return out if keep_key else out.drop(self.key)

    def transform_all(self, df: DataFrame) -> DataFrame:
        """Attach group and profile to every row, and ``seen``: whether its category was learned.

        Rows with a NULL or unseen category count as rare ones and take their
        profile, which is NULL if no category was rare.
        """
        group, *means = self.output_columns
        side = broadcast_checked(self.lookup.select(self.key, *self.output_columns, F.lit(True).alias("seen")))
        rare = self.lookup.where(F.col(group) == OTHERS).select(*means).first() or [None] * len(means)
        out = df.join(side, self.key, "left").drop(self.key).withColumn("seen", F.coalesce("seen", F.lit(False)))
        unseen = {group: OTHERS, **dict(zip(means, rare))}
        return out.withColumns({c: F.when(F.col("seen"), F.col(c)).otherwise(F.lit(v)) for c, v in unseen.items()})


@dataclass
class LocationEncoder:
    """Learn rare-category grouping and location profile on a fit table."""

    key: str = "bairro"
    threshold: int = 50
    count_col: str = "sold"

    def fit(self, rows: DataFrame) -> LocationEncoderModel:
        lookup = lookup_from_sums(partial_sums(rows, self.key, self.count_col), self.key, self.threshold)
        return LocationEncoderModel(self.key, lookup)


def fold_lookups(rows: DataFrame, fold_col: str, folds: Sequence[int], key: str = "bairro",
                 threshold: int = 50, count_col: str = "sold") -> DataFrame:
    """Per held-out fold ``f``: the encoder lookup learned on rows of all other folds.

    One aggregation by (fold, category) over the rows; the per-fold training
    sums are then derived from that small table, so k folds cost one scan.
    Result columns: ``_holdout``, ``key`` and the encoder outputs.
    """
    sums = partial_sums(rows, key, count_col, [fold_col])
    value_cols = [c for c in sums.columns if c.startswith("_")]
    holdouts = F.array(*[F.lit(int(f)) for f in folds])
    train = (sums.withColumn("_holdout", F.explode(holdouts))
             .where(F.col(fold_col) != F.col("_holdout"))
             .groupBy("_holdout", key).agg(*[F.sum(c).alias(c) for c in value_cols]))
    return lookup_from_sums(train, key, threshold, ["_holdout"])


def share_table(rows: DataFrame, key: str = "bairro") -> DataFrame:
    """Per non-null ``key``: its row count and share of all rows with a key."""
    counts = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))
    total = counts.agg(F.sum("n_rows")).scalar()
    return counts.withColumn("share", F.col("n_rows") / total)


def share_merge_lookup(rows: DataFrame, key: str = "bairro", min_share: float = 0.01,
                       other: str = "Other") -> DataFrame:
    """Per category: ``{key}_merged`` = itself if its share >= ``min_share``, else ``other``."""
    shares = share_table(rows, key)
    return shares.select(key, F.when(F.col("share") >= F.lit(min_share), F.col(key))
                         .otherwise(F.lit(other)).alias(f"{key}_merged"))


def indicator_name(level: str, prefix: str = "bairro_merged") -> str:
    return f"{prefix}_{level}"


def indicators(col: str, levels: Sequence[str]) -> list[Column]:
    """0/1 column per level; a NULL or other value gives 0 everywhere."""
    return [F.coalesce((F.col(col) == F.lit(lv)).cast("int"), F.lit(0)).alias(indicator_name(lv, col))
            for lv in levels]


def shared_levels(a: DataFrame, b: DataFrame, col: str) -> list[str]:
    """Non-null values of ``col`` present in both tables.

    Used for indicator columns over share-merged levels: each kept level holds
    at least the minimum share of the fit rows, so there are at most
    1 / min_share + 1 of them and collecting them is bounded.
    """
    both = a.select(col).distinct().intersect(b.select(col).distinct()).where(F.col(col).isNotNull())
    return sorted(r[col] for r in both.collect())


@dataclass
class PriceBandModel:
    """Fitted price-band encoder: band and merged level per neighbourhood."""

    key: str
    bands: DataFrame       # key, {key}_faixa
    merged: DataFrame      # key, {key}_merged
    unseen_band: int | None = None

    def transform(self, df: DataFrame) -> DataFrame:
        """Attach band and merged level; unseen neighbourhoods get ``unseen_band``
        (NULL by default) and a NULL merged level."""
        out = df.join(broadcast_checked(self.merged), self.key, "left") \
            .join(broadcast_checked(self.bands), self.key, "left")
        if self.unseen_band is not None:
            band = f"{self.key}_faixa"
            out = out.withColumn(band, F.coalesce(F.col(band), F.lit(int(self.unseen_band))))
        return out

    def transform_pair(self, fit_rows: DataFrame, scored: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Both tables encoded, with indicator columns for the merged levels
        present in both (so the two tables end with the same columns)."""
        a, b = self.transform(fit_rows), self.transform(scored)
        merged = f"{self.key}_merged"
        levels = shared_levels(a, b, merged)
        return a.select("*", *indicators(merged, levels)), b.select("*", *indicators(merged, levels))


@dataclass
class PriceBandEncoder:
    """Learn, on listings, each neighbourhood's price-per-m2 decile band
    (neighbourhoods weigh equally) and its share-merged level (< 1 % -> 'Other')."""

    key: str = "bairro"
    price: str = "value"
    area: str = "useful_area"
    min_share: float = 0.01
    unseen_band: int | None = None

    def fit(self, rows: DataFrame) -> PriceBandModel:
        from .bands import category_means, decile_bands
        priced = rows.withColumn("_price_m2", F.try_divide(F.col(self.price), F.col(self.area)))
        band = f"{self.key}_faixa"
        bands = decile_bands(category_means(priced, self.key, "_price_m2", "_mean"), "_mean", band) \
            .select(self.key, band)
        merged = share_merge_lookup(rows, self.key, self.min_share)
        return PriceBandModel(self.key, bands, merged, self.unseen_band)
