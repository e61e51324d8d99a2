"""Two nested holdout splits for fitting, tuning and evaluating models.

::

    ratings --10%--> validation      cold rows return to dev
       `--> dev --20%--> test        cold rows are dropped
             `--> train

A held-out row is *cold* if its user or movie appears in none of that split's training rows, so a
model fitted on them could not score it. Otherwise it is *warm*. Rows are sampled in the order of a
seeded MD5 hash of their user and movie, which any other tool can reproduce.

The ratings are shuffled, hashed and written once, clustered by user. Every later step scans that
table, and every aggregation by user reduces to about one row per user before its shuffle. Two
input columns are scanned a second time, so pass a materialized table, not an expensive plan.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastefit.functions.hashing import DEFAULT_SEED, hex_prefix_to_long, seeded_md5
from tastefit.operators.cleaning import PAIR_KEYS
from tastefit.operators.entities import add_membership_flags, aggregate_by_entity
from tastefit.operators.partitioning import count_and_sample, cluster_by
from tastefit.operators.stratified import LOT_DIGITS, Strata, split_by_random_key
from tastefit.session import run_concurrently
from tastefit.sources.scratch import materialize
from tastefit.sources.snapshots import Snapshot

# The fraction of all ratings held out for validation, and of dev held out for testing.
VALIDATION_SHARE = 0.1
TEST_SHARE = 0.2

# Storage path of each subset. The ``dev`` directory can be read as one table partitioned by subset.
SUBSET_TABLES = {
    "train": "dev/subset=train",
    "test": "dev/subset=test",
    "dropped": "dev/subset=dropped",
    "validation": "validation",
}


def union_with_holdout_flag(train: DataFrame, holdout: DataFrame) -> DataFrame:
    """Union the training and holdout rows, adding a ``held`` flag to distinguish them."""
    flagged_train = train.selectExpr("*", "false AS held")
    return flagged_train.unionByName(holdout.selectExpr("*", "true AS held"))


@dataclass(frozen=True)
class HoldoutSplit:
    """A stratified split in which ``n_held`` rows of ``trial``, warm or cold, are flagged ``held``.

    Models skip cold rows automatically, so scoring does not require :meth:`checked`.
    """

    trial: DataFrame
    n_held: int | None = None

    @property
    def unheld(self) -> DataFrame:
        return self.trial.filter("NOT held").drop("held")

    @property
    def held(self) -> DataFrame:
        return self.trial.filter("held").drop("held")

    def checked(self) -> CheckedSplit:
        """Classify held-out rows as warm or cold, joining only them and the few unseen ids."""
        cold_entities = aggregate_by_entity(
            self.trial, F.expr("every(held) AS all_held")
        ).filter("all_held")
        unseen_expr = """CASE WHEN has_user AND has_movie THEN 'both'
            WHEN has_user THEN 'user' WHEN has_movie THEN 'movie' END AS unseen"""
        flagged = add_membership_flags(self.held, cold_entities, at_most=self.n_held)
        return CheckedSplit(
            self.unheld,
            materialize(flagged.selectExpr(*self.held.columns, unseen_expr)),
        )


@dataclass(frozen=True)
class CheckedSplit:
    """A split with an ``unseen`` column on held-out rows: ``user``, ``movie``, ``both`` or null."""

    unheld: DataFrame
    held: DataFrame

    @property
    def warm(self) -> DataFrame:
        return self.held.filter("unseen IS NULL").drop("unseen")

    @property
    def cold(self) -> DataFrame:
        return self.held.filter("unseen IS NOT NULL")

    @property
    def restored(self) -> DataFrame:
        """The training rows plus the cold rows, i.e. everything except the warm rows."""
        return self.unheld.unionByName(self.cold.drop("unseen"))

    @property
    def trial(self) -> DataFrame:
        """The restored rows for training and the warm rows, flagged ``held``, for scoring."""
        flagged_holdout = self.held.selectExpr(
            *self.unheld.columns, "unseen IS NULL AS held"
        )
        return self.unheld.selectExpr("*", "false AS held").unionByName(flagged_holdout)


@dataclass(frozen=True)
class RatingSets:
    """The result of both splits. ``dev`` is the union of ``train``, ``test`` and ``dropped``."""

    dev: DataFrame
    validation: DataFrame
    train: DataFrame
    test: DataFrame
    dropped: DataFrame

    def labelled(self) -> DataFrame:
        """Return every rating once, labelled with its ``subset``."""
        subsets = (
            getattr(self, name).withColumn("subset", F.lit(name))
            for name in SUBSET_TABLES
        )
        return reduce(DataFrame.unionByName, subsets)

    def draws(self) -> tuple[CheckedSplit, HoldoutSplit]:
        """Rebuild the validation and test splits.

        Unlike in :func:`split_validation_and_test`, rows returned to dev count as never held out.
        """
        validation = self.validation.withColumn("unseen", F.lit(None).cast("string"))
        holdout = self.test.unionByName(self.dropped)
        return CheckedSplit(self.dev, validation), HoldoutSplit(
            union_with_holdout_flag(self.train, holdout)
        )

    def tables(self) -> dict[str, DataFrame]:
        """Map storage paths to subsets, so each can be read separately and none is duplicated."""
        return {table: getattr(self, subset) for subset, table in SUBSET_TABLES.items()}

    @classmethod
    def stored_in(cls, snapshot: Snapshot) -> RatingSets:
        subsets = {subset: snapshot[table] for subset, table in SUBSET_TABLES.items()}
        return cls(
            subsets["train"]
            .unionByName(subsets["test"])
            .unionByName(subsets["dropped"]),
            **subsets,
        )


def split_validation(
    ratings: DataFrame, share: float = VALIDATION_SHARE, seed: int = DEFAULT_SEED
) -> CheckedSplit:
    """Split usable ratings into the validation set (``warm``) and dev (``restored``)."""
    rows, _, strata = _with_random_keys(ratings, seed, ["validation"])
    return _split_holdout(rows, strata, share, seed, "validation").checked()


def split_validation_and_test(
    ratings: DataFrame,
    validation_share: float = VALIDATION_SHARE,
    test_share: float = TEST_SHARE,
    seed: int = DEFAULT_SEED,
) -> tuple[CheckedSplit, HoldoutSplit]:
    """Return the validation split of usable ratings and the test split of the remaining rows."""
    rows, counts, strata = _with_random_keys(ratings, seed, ["validation", "test"])
    val_split = _split_holdout(
        rows, strata, validation_share, seed, "validation"
    ).checked()
    dev_counts = counts.union(val_split.warm.select("rating", F.lit(-1)))
    test_split = _split_holdout(
        val_split.restored, Strata.from_counts(dev_counts), test_share, seed, "test"
    )
    return (
        CheckedSplit(
            val_split.unheld.drop("test_lot"), val_split.held.drop("test_lot")
        ),
        test_split,
    )


def split_ratings(
    ratings: DataFrame,
    validation_share: float = VALIDATION_SHARE,
    test_share: float = TEST_SHARE,
    seed: int = DEFAULT_SEED,
) -> RatingSets:
    """Split usable ratings into dev and validation, and dev into train, test and dropped."""
    val_split, unchecked = split_validation_and_test(
        ratings, validation_share, test_share, seed
    )
    test_split = unchecked.checked()
    dropped = test_split.cold.drop("unseen")
    return RatingSets(
        val_split.restored, val_split.warm, test_split.unheld, test_split.warm, dropped
    )


def get_cold_start_rows(ratings: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Return the cold rows of both splits with the split name (``draw``) and cause (``unseen``)."""
    val_split, test_split = split_validation_and_test(ratings, seed=seed)
    dropped = test_split.checked().cold.selectExpr("'test' AS draw", "*")
    return val_split.cold.selectExpr("'validation' AS draw", "*").unionByName(dropped)


def compute_split_balance(rating_sets: RatingSets) -> DataFrame:
    """Compute each rating value's share within each subset and across all ratings."""
    counts = materialize(
        rating_sets.labelled().groupBy("subset", "rating").agg(F.count("*").alias("n"))
    )
    sizes = dict(counts.groupBy("subset").sum("n").collect())
    subset_size = F.map_from_arrays(
        F.lit(list(SUBSET_TABLES)),
        F.lit([sizes.get(subset, 0) for subset in SUBSET_TABLES]),
    )[F.col("subset")]
    overall_count = F.sum("n").over(Window.partitionBy("rating"))
    return counts.withColumns(
        {
            "share": F.col("n") / subset_size,
            "overall_share": overall_count / sum(sizes.values()),
        }
    )


def _with_random_keys(
    ratings: DataFrame, seed: int, split_names: list[str]
) -> tuple[DataFrame, DataFrame, Strata]:
    """Return materialized ratings with a random key per split, counts by rating, and strata."""
    random_keys = {
        f"{split_name}_lot": hex_prefix_to_long(
            seeded_md5(seed, split_name, *PAIR_KEYS), LOT_DIGITS
        ).cast("int")
        for split_name in split_names
    }
    profile = count_and_sample(ratings, "rating", "user_id")
    counts = profile.select("rating", "n")
    rows, strata = run_concurrently(
        lambda: materialize(
            cluster_by(ratings, "user_id", probe=profile).withColumns(random_keys)
        ),
        lambda: Strata.from_counts(counts),
    )
    return rows, counts, strata


def _split_holdout(
    rows: DataFrame, strata: Strata, share: float, seed: int, split_name: str
) -> HoldoutSplit:
    tie_breakers = [seeded_md5(seed, split_name, *PAIR_KEYS), "rating", "rated_at"]
    flagged = split_by_random_key(
        rows.withColumnRenamed(f"{split_name}_lot", "lot"), strata, share, tie_breakers
    )
    return HoldoutSplit(flagged.drop("stratum"), sum(strata.quotas(share)))
