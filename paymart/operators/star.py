"""A declarative star schema shared by key generation, loading, queries and data quality checks.

Denormalized rows have one column per attribute, such as `payer_region`, plus the measures. A `StarSchema` splits
them into dimension and fact tables; a `Star` holds those tables and queries them by attribute.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymart.functions.keys import surrogate_key
from paymart.functions.numbers import exact_sum, wide_sum, wide_type
from paymart.operators.frames import run_concurrently, stack
from paymart.operators.joins import fits_broadcast, salted_join

ROLE = "role"
MAX_LISTED_IDS = 1000


@dataclass(frozen=True, eq=False)
class Dimension:
    """A dimension table: a surrogate key, the string labels it hashes, and integers derived from the first label."""

    table: str
    key: str
    labels: tuple[str, ...]
    derived: Mapping[str, Callable[[Column], Column]] = field(default_factory=dict)

    @property
    def types(self) -> dict[str, str]:
        """The table's columns and their types."""
        return (
            {self.key: "bigint"}
            | dict.fromkeys(self.labels, "string")
            | dict.fromkeys(self.derived, "int")
        )


@dataclass(frozen=True, eq=False)
class DimensionLink:
    """A foreign key of the fact table and the dimension it references.

    `names` maps attribute names to dimension columns. For a role-playing dimension, `role` prefixes the attribute
    names, and `fixed` holds the labels that are constant for the role rather than read from the row.
    """

    key: str
    dimension: Dimension
    names: Mapping[str, str]
    role: str | None = None
    fixed: Mapping[str, str] = field(default_factory=dict)

    @property
    def attributes(self) -> dict[str, str]:
        """The dimension column for each attribute that this link provides."""
        prefix = f"{self.role.lower()}_" if self.role else ""
        return {prefix + name: column for name, column in self.names.items()}

    @property
    def label_attributes(self) -> dict[str, str]:
        """The subset of `attributes` present in denormalized rows; the rest are derived from these."""
        return {
            name: column
            for name, column in self.attributes.items()
            if column in self.dimension.labels
        }

    def view(self, dimension_df: DataFrame, attributes: Mapping[str, str]) -> DataFrame:
        """Project a dimension, aliasing its key to the foreign key and its columns to the attribute names."""
        alias_exprs = [f"{column} AS {name}" for name, column in attributes.items()]
        return dimension_df.selectExpr(
            f"{self.dimension.key} AS {self.key}", *alias_exprs
        )


@dataclass(frozen=True)
class Measure:
    """An additive fact column, with the name and type of its total in reports."""

    column: str
    dtype: str
    total: str
    total_dtype: str

    @property
    def overflow(self) -> str:
        """The column that stores a cell's sum while it overflows `dtype`, as later rows may bring it back in range."""
        return f"overflowed_{self.column}"

    def narrowed(self, wide_total: Column) -> dict[str, Column]:
        """Downcast a wide sum to the measure column, falling back to `overflow`. At most one of them is non-null."""
        downcast = wide_total.try_cast(self.dtype)
        return {
            self.column: downcast,
            self.overflow: F.when(downcast.isNull(), wide_total).cast(
                wide_type(self.dtype)
            ),
        }


@dataclass(frozen=True, eq=False)
class StarSchema:
    """The dimension links and measures of a fact table. Null labels are stored and hashed as `missing_label`."""

    fact_table: str
    links: tuple[DimensionLink, ...]
    measures: tuple[Measure, ...]
    missing_label: str

    @property
    def dimensions(self) -> list[Dimension]:
        """The distinct dimensions referenced by the links."""
        return list(dict.fromkeys(link.dimension for link in self.links))

    @property
    def keys(self) -> list[str]:
        """The foreign key columns, which together define the fact table's grain."""
        return [link.key for link in self.links]

    @property
    def attributes(self) -> list[str]:
        """The attribute columns of denormalized rows."""
        return [name for link in self.links for name in link.label_attributes]

    @property
    def measure_types(self) -> dict[str, str]:
        """The measure columns and their types."""
        return {measure.column: measure.dtype for measure in self.measures}

    @property
    def overflow_types(self) -> dict[str, str]:
        """The measures' overflow columns and their types."""
        return {measure.overflow: wide_type(measure.dtype) for measure in self.measures}

    @property
    def fact_types(self) -> dict[str, str]:
        """The fact table's columns and their types."""
        return dict.fromkeys(self.keys, "bigint") | self.measure_types

    def link_of(self, attribute: str) -> DimensionLink:
        """Return the link that provides an attribute."""
        for link in self.links:
            if attribute in link.attributes:
                return link
        valid_names = ", ".join(name for link in self.links for name in link.attributes)
        raise ValueError(f"unknown attribute {attribute!r}; choose from {valid_names}")

    def links_to(self, dimension: Dimension) -> list[DimensionLink]:
        """Return the links that reference a dimension."""
        return [link for link in self.links if link.dimension is dimension]

    def id_of(self, link: DimensionLink) -> Column:
        """Compute the link's surrogate key from a denormalized row."""
        return surrogate_key(*self._labels(link)).alias(link.key)

    def with_ids(self, df: DataFrame) -> DataFrame:
        """Replace the attributes of denormalized rows with surrogate keys."""
        passthrough_cols = [name for name in df.columns if name not in self.attributes]
        return df.select(*[self.id_of(link) for link in self.links], *passthrough_cols)

    def measure_sums(self) -> list[Column]:
        """Return a sum expression for each measure, preserving its name and type."""
        return [
            exact_sum(F.col(measure.column), measure.dtype).alias(measure.column)
            for measure in self.measures
        ]

    def fact(self, df: DataFrame) -> DataFrame:
        """Aggregate denormalized rows to the fact grain, with the measures and their overflow columns.

        Surrogate keys are hashes of labels, so no dimension lookup is needed and only numeric columns are shuffled.
        """
        sums = [
            measure.narrowed(wide_sum(F.col(measure.column), measure.dtype))
            for measure in self.measures
        ]
        agg_exprs = [
            expr.alias(name) for columns in sums for name, expr in columns.items()
        ]
        return (
            self.with_ids(df)
            .groupBy(*self.keys)
            .agg(*agg_exprs)
            .select(*self.fact_types, *self.overflow_types)
        )

    def star(self, df: DataFrame) -> Star:
        """Build the fact and dimension tables from denormalized rows."""
        return Star(self, self.fact(df), self.dimension_tables(self.label_list(df)))

    def members(self, dimension: Dimension, df: DataFrame) -> DataFrame:
        """Extract a dimension's members from denormalized rows, across all roles."""
        return self.dimension_tables(self.label_list(df, self.links_to(dimension)))[
            dimension.table
        ]

    def label_list(
        self, df: DataFrame, links: Sequence[DimensionLink] | None = None
    ) -> DataFrame:
        """Extract the distinct labels for `links` (all by default) in a single scan; see `dimension_tables`."""
        max_labels = max(len(dimension.labels) for dimension in self.dimensions)

        def build_label_struct(link: DimensionLink) -> Column:
            labels = [*self._labels(link), *[F.lit("")] * max_labels][:max_labels]
            dimension_index = F.lit(self.dimensions.index(link.dimension)).alias(
                "dimension"
            )
            return F.struct(
                dimension_index,
                *[label.alias(f"label_{i}") for i, label in enumerate(labels)],
            )

        return df.select(
            F.inline(F.array(*map(build_label_struct, links or self.links)))
        ).distinct()

    def dimension_tables(self, labels_df: DataFrame) -> dict[str, DataFrame]:
        """Build dimension tables with surrogate keys from the output of `label_list`, keyed by table name."""

        def build_table(dimension_index: int, dimension: Dimension) -> DataFrame:
            labels = [F.col(f"label_{i}") for i in range(len(dimension.labels))]
            derived_cols = [derive(labels[0]) for derive in dimension.derived.values()]
            members_df = labels_df.where(F.col("dimension") == dimension_index)
            return members_df.select(
                surrogate_key(*labels), *labels, *derived_cols
            ).toDF(*dimension.types)

        return {
            dimension.table: build_table(i, dimension)
            for i, dimension in enumerate(self.dimensions)
        }

    def _labels(self, link: DimensionLink) -> list[Column]:
        default_label = F.lit(self.missing_label)
        label_exprs = {label: F.lit(value) for label, value in link.fixed.items()}
        label_exprs |= {
            label: F.coalesce(name, default_label)
            for name, label in link.label_attributes.items()
        }
        return [label_exprs[label] for label in link.dimension.labels]


@dataclass(frozen=True, eq=False)
class Star:
    """A fact table and its dimensions, keyed by table name. No integrity constraints are assumed to hold."""

    schema: StarSchema
    fact: DataFrame
    dimensions: Mapping[str, DataFrame]
    conditions: tuple[tuple[str, Column], ...] = ()

    @property
    def tables(self) -> dict[str, DataFrame]:
        """The fact and dimension tables, keyed by table name."""
        return {self.schema.fact_table: self.fact, **self.dimensions}

    def with_fact(self, fact_df: DataFrame) -> Star:
        """Return a copy with the fact table replaced."""
        return replace(self, fact=fact_df)

    def with_dimensions(self, dimensions: Mapping[str, DataFrame]) -> Star:
        """Return a copy with the given dimension tables replaced."""
        return replace(self, dimensions={**self.dimensions, **dimensions})

    def where(self, attribute: str, predicate: Callable[[Column], Column]) -> Star:
        """Restrict `totals` to dimension members whose attribute satisfies the predicate."""
        return replace(
            self,
            conditions=(*self.conditions, (attribute, predicate(F.col(attribute)))),
        )

    def per_role(self) -> Star:
        """Unpivot each fact row into one row per role, in a single scan.

        The result has a `role` attribute, and role-specific attributes lose their prefix: `region` is the
        payer's region on one copy of a row and the receiver's on the other.
        """
        common_links = [link for link in self.schema.links if link.role is None]
        keys_by_role: dict[str, dict[str, str]] = {}
        merged_links: dict[Dimension, DimensionLink] = {}
        for link in self.schema.links:
            if link.role is not None:
                keys_by_role.setdefault(link.role, {})[link.dimension.key] = link.key
                merged_links[link.dimension] = DimensionLink(
                    link.dimension.key, link.dimension, link.names
                )
        schema = replace(self.schema, links=(*common_links, *merged_links.values()))
        return replace(
            self, schema=schema, fact=self.fact.select("*", stack(ROLE, keys_by_role))
        )

    def totals(self, *attributes: str) -> DataFrame:
        """Sum all measures by the given attributes, with inner join semantics for only the required dimensions.

        A null or orphaned foreign key drops the row, and a duplicate dimension key fans it out. The fact table is
        pre-aggregated by key before joining, which reduces hot keys to a few rows. A condition matching at most
        `MAX_LISTED_IDS` members is also pushed down as an IN filter on their keys, collected during this call, so
        the scan can prune partitions and row groups. The pushdown does not change the result.
        """
        fact_attributes = [name for name in attributes if name in self.fact.columns]
        links = list(
            dict.fromkeys(
                self.schema.link_of(name)
                for name in attributes
                if name not in fact_attributes
            )
        )
        df = self.fact
        for link in dict.fromkeys(
            self.schema.link_of(name) for name, _ in self.conditions
        ):
            ids = [
                row[0]
                for row in self._chosen(link).select(link.key).take(MAX_LISTED_IDS + 1)
            ]
            can_push_down = len(ids) <= MAX_LISTED_IDS
            if can_push_down:
                df = df.where(F.col(link.key).isin(ids))
            can_skip_join = can_push_down and len(set(ids)) == len(ids)
            if not can_skip_join and link not in links:
                links.append(link)

        if links:
            df = self._summed(df, [*fact_attributes, *[link.key for link in links]])
        for link in links:
            df = df.join(self._chosen(link), link.key)
        sums = [
            F.sum(measure.column).cast(measure.total_dtype).alias(measure.total)
            for measure in self.schema.measures
        ]
        return df.groupBy(*attributes).agg(*sums)

    def rolled_up(self, *attributes: str) -> DataFrame:
        """Roll up the fact table to the attributes' foreign keys, preserving `totals` for any of those attributes."""
        return self._summed(
            self.fact,
            list(dict.fromkeys(self.schema.link_of(name).key for name in attributes)),
        )

    def labelled(self) -> DataFrame:
        """Replace the fact table's foreign keys with attributes. Null or orphaned keys yield null attributes."""
        views = {
            link: link.view(self.members_of(link), link.label_attributes)
            for link in self.schema.links
        }
        passthrough_cols = [
            name for name in self.fact.columns if name not in self.schema.keys
        ]
        return self.look_up(views).select(*self.schema.attributes, *passthrough_cols)

    def look_up(
        self, views: Mapping[DimensionLink, DataFrame], regroup_by: str | None = None
    ) -> DataFrame:
        """Left-join a projection of each link's dimension to the fact table, as `joins.lookup_join` does.

        If `regroup_by` is set, rows are rebalanced by that key before the broadcast joins widen them.
        """
        table_names = list(dict.fromkeys(link.dimension.table for link in views))
        size_checks = [
            partial(fits_broadcast, self.dimensions[name]) for name in table_names
        ]
        can_broadcast = dict(
            zip(
                table_names,
                run_concurrently(self.fact.sparkSession, size_checks),
                strict=True,
            )
        )
        df = self.fact
        for link, view_df in views.items():
            if not can_broadcast[link.dimension.table]:
                df = salted_join(df, view_df, [link.key])
        if regroup_by:
            df = df.hint("rebalance", regroup_by)
        for link, view_df in views.items():
            if can_broadcast[link.dimension.table]:
                df = df.join(F.broadcast(view_df), link.key, "left")
        return df

    def members_of(self, link: DimensionLink) -> DataFrame:
        """Return the dimension table that a link references."""
        return self.dimensions[link.dimension.table]

    def _chosen(self, link: DimensionLink) -> DataFrame:
        """Return the link's dimension members that satisfy all conditions on its attributes."""
        members_df = link.view(self.members_of(link), link.attributes)
        for attribute, condition in self.conditions:
            if attribute in link.attributes:
                members_df = members_df.where(condition)
        return members_df

    def _summed(self, df: DataFrame, grain: Sequence[str]) -> DataFrame:
        return df.groupBy(*grain).agg(
            *[
                F.sum(measure.column).alias(measure.column)
                for measure in self.schema.measures
            ]
        )
