"""One-hot encoding for categorical columns. Values stay in a DataFrame to allow any cardinality."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml.feature import OneHotEncoder
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.operators.ranking import number_rows
from reelmill.operators.skew import lookup_join
from reelmill.sources.folders import Folder


@dataclass(frozen=True)
class Categories:
    """The cardinality and mode of each column that has at least one non-null value.

    ``table`` maps each (name, value) to its ``position`` among all one-hot features, in code-point
    order.
    """

    counts: dict[str, int]
    commonest: dict[str, str]
    table: DataFrame = field(compare=False)

    @classmethod
    def learn_each(
        cls, df: DataFrame, columns: Sequence[str], n_subsets: int
    ) -> list["Categories"]:
        """Fit categories separately for each ``subset`` id in ``df``."""
        values = df.unpivot("subset", list(columns), "name", "value").dropna()
        key_columns = ["subset", "name", "value"]
        numbered = number_rows(
            values.groupBy(*key_columns).count(), key_columns, "number"
        )
        mode = F.min_by("value", F.struct(-F.col("count"), "value"))
        stats = sorted(
            numbered.groupBy("subset", "name").agg(F.count("*"), mode).collect()
        )

        def build_for_subset(subset_id: int) -> Categories:
            subset_stats = [row[1:] for row in stats if row.subset == subset_id]
            position = (
                F.col("number")
                - 1
                - sum(row[2] for row in stats if row.subset < subset_id)
            )
            table = numbered.withColumn("position", position.cast("int")).filter(
                f"subset = {subset_id}"
            )
            return cls(
                {name: count for name, count, _ in subset_stats},
                {name: value for name, _, value in subset_stats},
                table.select("name", "value", "position"),
            )

        return [build_for_subset(subset_id) for subset_id in range(n_subsets)]

    def save(self, folder: Folder) -> None:
        folder.write_json(
            "categories.json", {"counts": self.counts, "commonest": self.commonest}
        )
        folder.write_rows("categories", self.table)

    @classmethod
    def load(cls, folder: Folder) -> "Categories":
        return cls(
            **folder.read_json("categories.json"), table=folder.read_rows("categories")
        )

    @property
    def width(self) -> int:
        return sum(self.counts.values())

    @property
    def vector_columns(self) -> list[str]:
        return [f"_is_{name}" for name in self.counts]

    def with_indicators(self, movies: DataFrame) -> DataFrame:
        """Add the one-hot ``vector_columns``.

        Nulls are imputed with the mode, and unseen values are encoded as all zeros.
        """
        offset = 0
        for (name, cardinality), output_col in zip(
            self.counts.items(), self.vector_columns
        ):
            column_values = self.table.filter(F.col("name") == name)
            index_lookup = column_values.selectExpr(
                "value AS _value", f"position - {offset} AS _place"
            )
            imputed = movies.withColumn(
                "_value", F.coalesce(name, F.lit(self.commonest[name]))
            )
            joined = lookup_join(
                imputed, index_lookup, cardinality, ["_value"], "movie_id", "left"
            )
            # Declaring the size in metadata lets the encoder skip a scan. The encoder drops the
            # last index, which is reserved for unseen values.
            metadata = {"ml_attr": {"type": "nominal", "num_vals": cardinality + 1}}
            category_index = F.coalesce("_place", F.lit(cardinality)).alias(
                "_place", metadata=metadata
            )
            indexed = joined.select(*movies.columns, category_index)
            encoder = OneHotEncoder(inputCol="_place", outputCol=output_col).fit(
                indexed
            )
            movies = encoder.transform(indexed).drop("_place")
            offset = offset + cardinality
        return movies
