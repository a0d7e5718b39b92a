"""Build sparse feature vectors using min-max scaling or Box-Cox transforms, and one-hot encoding.

A feature's *slot* is its index in the vector: numeric columns first, then one indicator per level,
with columns in role order and levels sorted by code point. A vector is stored as two parallel
arrays, ``slots`` (ascending) and ``feature_values`` (non-zero).
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, desc

from ridgebeam.functions import sql, values
from ridgebeam.operators.columns import replace_columns, unpivot, unpivot_categorical
from ridgebeam.operators.ranking import with_row_numbers
from ridgebeam.roles import Roles, require_columns
from ridgebeam.runtime import join_lookup_table, create_small_dataframe

# Up to this many of the most frequent levels are inlined in the query plan; the rest need a join.
MAX_INLINE_LEVELS = 5_000
FEATURE_NAME_EXPR = "concat_ws('_', source_column, category)"

Ranges = dict[str, tuple[float, float]]


def count_levels(df: DataFrame, roles: Roles) -> DataFrame:
    """Compute ``row_count`` per ``column_no`` and ``category``."""
    levels_df = unpivot_categorical(df, roles)
    return levels_df.groupBy("column_no", "category").agg(count("*").alias("row_count"))


def compute_numeric_ranges(df: DataFrame, roles: Roles) -> DataFrame:
    """Compute ``row_count``, ``min_value`` and ``max_value`` for each imputed numeric column."""
    imputed_exprs = [values.finite_or_zero(sql.quoted(name)) for name in roles.numeric]
    ranges_expr = sql.array(
        (f"struct(min({expr}), max({expr}))" for expr in imputed_exprs),
        "struct<min_value: double, max_value: double>",
    )
    return (
        df.selectExpr("count(*) AS row_count", f"{ranges_expr} AS spans")
        .filter("row_count > 0")
        .selectExpr("row_count", "posexplode(spans) AS (column_no, span)")
        .select("column_no", "row_count", "span.*")
    )


def fit_ranges(df: DataFrame, roles: Roles) -> Ranges:
    """Return each numeric column's minimum and maximum, or (0, 0) if the input is empty."""
    ranges = dict.fromkeys(roles.numeric, (0.0, 0.0))
    for row in compute_numeric_ranges(df, roles).collect():
        ranges[roles.numeric[row.column_no]] = (row.min_value, row.max_value)
    return ranges


def min_max_scale(df: DataFrame, ranges: Ranges) -> DataFrame:
    """Min-max scale columns. Constant columns become 0; out-of-range values aren't clipped."""
    scaled_exprs = {
        name: values.scaled(sql.quoted(name), *bounds)
        for name, bounds in ranges.items()
    }
    return replace_columns(df, scaled_exprs)


def with_slots(
    features_df: DataFrame, roles: Roles, limit: int = MAX_INLINE_LEVELS
) -> DataFrame:
    """Replace ``column_no`` with ``slot`` and ``source_column``, given one row per feature.

    Up to ``limit`` features are indexed on the driver; larger inputs use a distributed sort.
    """
    head_rows = features_df.limit(limit + 1).collect()
    if len(head_rows) <= limit:
        head_rows.sort(key=lambda row: (row.column_no, row.category or ""))
        indexed_df = create_small_dataframe(
            features_df.sparkSession,
            [(slot, *row) for slot, row in enumerate(head_rows)],
            ", ".join(["slot int", *map(" ".join, features_df.dtypes)]),
        )
    else:
        indexed_df, _ = with_row_numbers(features_df, ["column_no", "category"], "slot")
    other_cols = [
        name for name in features_df.columns if name not in ("column_no", "category")
    ]
    source_expr = f"{sql.name_at(roles.features, 'column_no')} AS source_column"
    return indexed_df.selectExpr(
        "CAST(slot AS int) AS slot", source_expr, "category", *other_cols
    )


@dataclass(frozen=True)
class Encoder:
    """Fitted levels and ranges for vectorising any DataFrame with the same feature columns.

    ``feature_map`` has one row per slot and remains a DataFrame regardless of cardinality.
    ``frequent`` holds the slots of only the most frequent levels. Those are encoded by a
    projection, so typical inputs need no shuffle. Columns listed in ``powers`` are Box-Cox
    transformed instead of scaled.
    """

    roles: Roles
    feature_map: DataFrame
    width: int
    ranges: Ranges
    frequent: list[Row]
    powers: dict[str, float] = field(default_factory=dict)

    @classmethod
    def fit(
        cls, df: DataFrame, roles: Roles, inline_levels: int = MAX_INLINE_LEVELS
    ) -> Encoder:
        require_columns(df, roles.features)
        stats_df = count_levels(df, roles).unionByName(
            compute_numeric_ranges(df, roles), allowMissingColumns=True
        )
        return cls.from_map(
            with_slots(stats_df, roles, inline_levels), roles, inline_levels
        )

    @classmethod
    def from_map(
        cls,
        feature_map: DataFrame,
        roles: Roles,
        inline_levels: int = MAX_INLINE_LEVELS,
    ) -> Encoder:
        """Rebuild an encoder from its stored feature map."""
        limit = len(roles.numeric) + inline_levels
        head_rows = feature_map.limit(limit + 1).collect()
        width = len(head_rows)
        if width > limit:
            head_rows = (
                feature_map.orderBy(desc("row_count"), "slot").limit(limit).collect()
            )
            width = feature_map.count()
        # Numeric features have the full row count and the lowest slots, so they always sort first.
        head_rows.sort(key=lambda row: (-row.row_count, row.slot))
        ranges = dict.fromkeys(roles.numeric, (0.0, 0.0))
        for row in head_rows[: len(roles.numeric)]:
            ranges[row.source_column] = (row.min_value, row.max_value)
        powers = {
            row.source_column: row.power for row in head_rows if is_box_cox_feature(row)
        }
        return cls(
            roles, feature_map, width, ranges, head_rows[len(roles.numeric) :], powers
        )

    def keyed_by(self, key_col: str) -> Encoder:
        """Return a copy of this encoder that uses a different key column."""
        return replace(self, roles=replace(self.roles, key=key_col))

    def unscaled(self) -> Encoder:
        """Return an encoder that imputes numeric features without scaling them."""
        identity_bounds = {
            "min_value": F.expr("IF(category IS NULL, 0D, NULL)"),
            "max_value": F.expr("IF(category IS NULL, 1D, NULL)"),
        }
        ranges = dict.fromkeys(self.ranges, (0.0, 1.0))
        return replace(
            self,
            feature_map=self.feature_map.withColumns(identity_bounds),
            ranges=ranges,
        )

    def with_powers(self, fit_df: DataFrame) -> Encoder:
        """Return an encoder using fitted Box-Cox powers. Other numeric columns are only imputed."""
        powers = dict(
            fit_df.select("source_column", "fitted_lambda").dropna().collect()
        )
        map_entries = ", ".join(
            f"{sql.text(name)}, {sql.double(p)}" for name, p in powers.items()
        )
        power_expr = F.expr(
            f"CAST(map({map_entries}) AS map<string, double>)[source_column]"
        )
        unscaled_encoder = self.unscaled()
        feature_map = unscaled_encoder.feature_map.withColumn("power", power_expr)
        return replace(unscaled_encoder, feature_map=feature_map, powers=powers)

    def features(self) -> DataFrame:
        """Return each slot's name and metadata, in the schema used to store model features."""
        return self.feature_map.selectExpr(
            "slot",
            f"{FEATURE_NAME_EXPR} AS feature_name",
            "source_column",
            "category",
            "min_value",
            "max_value",
            *["power"] * bool(self.powers),
        )

    def one_hot(self, df: DataFrame) -> DataFrame:
        """Return the active ``indicator_no`` per row and categorical column; null if unseen."""
        key_col = sql.quoted(self.roles.key)
        unpivoted_df = self._cells(df)
        if self._has_rare_levels():
            rare_df = self._join_rare(unpivoted_df, "left")
            unpivoted_df = unpivoted_df.filter("slot IS NOT NULL").unionByName(rare_df)
        indicator_expr = f"slot - {len(self.roles.numeric)} AS indicator_no"
        return unpivoted_df.selectExpr(
            key_col, "source_column", "category", indicator_expr
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Add ``slots`` and ``feature_values``. An unseen level sets no indicator."""
        require_columns(df, self.roles.features)
        numeric_exprs = map(self._number, self.ranges)
        lookup_exprs = (f"coalesce({lookup}, -1)" for lookup in self._lookups())
        encoded_df = df.selectExpr(
            "*",
            f"{sql.array(numeric_exprs, 'double')} AS _numbers",
            f"array_remove({sql.array(lookup_exprs, 'int')}, -1) AS _levels",
        )
        if self._has_rare_levels():
            rare_df = self._join_rare(self._cells(df), "inner")
            grouped = rare_df.groupBy(sql.quoted(self.roles.key))
            rare_slots_df = grouped.agg(collect_set("slot").alias("_rare"))
            encoded_df = encoded_df.join(
                rare_slots_df, self.roles.key, "left"
            ).withColumn(
                "_levels",
                F.expr("sort_array(concat(_levels, coalesce(_rare, array())))"),
            )
        nonzero_slots_expr = (
            "array_remove(transform(_numbers, (x, place) -> IF(x = 0, -1, place)), -1)"
        )
        ones_expr = "array_repeat(1D, size(_levels))"
        return encoded_df.selectExpr(
            *map(sql.quoted, df.columns),
            f"concat({nonzero_slots_expr}, _levels) AS slots",
            f"concat(array_remove(_numbers, 0D), {ones_expr}) AS feature_values",
        )

    def _number(self, name: str) -> str:
        if name not in self.powers:
            return values.scaled(sql.quoted(name), *self.ranges[name])
        error_expr = (
            f"raise_error({sql.text(f'{name} must exceed -1 for its power transform')})"
        )
        return f"coalesce({values.box_cox(sql.quoted(name), self.powers[name])}, {error_expr})"

    def _has_rare_levels(self) -> bool:
        return self.width > len(self.ranges) + len(self.frequent)

    def _lookups(self) -> list[str]:
        """Build a level-to-slot lookup expression for each categorical column.

        Map lookups are linear scans, so the most frequent levels go first.
        """
        map_entries = {name: [] for name in self.roles.categorical}
        for row in self.frequent:
            map_entries[row.source_column].append(
                f"{sql.text(row.category)}, {row.slot}"
            )
        return [
            f"CAST(map({', '.join(pairs)}) AS map<string, int>)[{values.level(sql.quoted(name))}]"
            for name, pairs in map_entries.items()
        ]

    def _cells(self, df: DataFrame) -> DataFrame:
        struct_exprs = (
            f"struct({sql.text(name)}, {values.level(sql.quoted(name))}, {lookup})"
            for name, lookup in zip(self.roles.categorical, self._lookups())
        )
        struct_type = "struct<source_column: string, category: string, slot: int>"
        key_col = sql.quoted(self.roles.key)
        return unpivot(df, list(struct_exprs), struct_type, key_col).select(
            key_col, "cell.*"
        )

    def _join_rare(self, unpivoted_df: DataFrame, how: str) -> DataFrame:
        lookup_df = self.feature_map.select("source_column", "category", "slot")
        unmatched_df = unpivoted_df.filter("slot IS NULL").drop("slot")
        join_keys = ["source_column", "category"]
        return join_lookup_table(
            unmatched_df,
            lookup_df,
            self.width,
            join_keys,
            sql.quoted(self.roles.key),
            how,
        )


def is_box_cox_feature(feature: Row) -> bool:
    """Return whether a feature row describes a Box-Cox transformed column."""
    return "power" in feature and feature.power is not None
