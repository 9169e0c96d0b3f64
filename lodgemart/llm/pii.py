"""Finding and redacting personal data.

Patterns propose overlapping spans. Those that pass a strict test, such as a card number's check
digit, are certain. Boosted trees judge the others by format and context, and a span is taken if
its calibrated probability reaches the threshold of its kind. All of this happens inside each row,
in built-in expressions, so a corpus is read once and nothing is shuffled.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_prepend,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    explode,
    greatest,
    least,
    lit,
    map_from_arrays,
    pmod,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from lodgemart.llm.arrays import between, bind, prefix_scan
from lodgemart.llm.boosting import BoostedTrees
from lodgemart.llm.calibration import Sigmoid
from lodgemart.llm.pii_candidates import KINDS, features, find_candidates
from lodgemart.llm.rows import pack_rows, unpack_rows

# A candidate is a positive example if annotated data covers this share of it.
_MIN_COVERAGE = 0.8
_THRESHOLDS = np.linspace(0.05, 0.95, 19)


@dataclass(frozen=True)
class PiiDetector:
    """The trees that score candidates, their calibration, and each kind's threshold."""

    trees: BoostedTrees
    calibration: Sigmoid
    thresholds: Mapping[str, float]

    @classmethod
    def fit(
        cls, examples: DataFrame, max_candidates: int = 20_000, miss_cost: float = 2.0
    ) -> "PiiDetector":
        """Learn from rows of ``text`` and its annotated ``spans``, each with ``start`` and ``end``.

        At most ``max_candidates`` candidates are drawn, by hash. Those of two thirds of the texts
        grow the trees. The others calibrate them and choose, per kind, the threshold that is
        cheapest if a miss costs ``miss_cost`` false alarms. Null spans mean none. A kind of which
        there is no example is found only where it is certain.
        """
        drawn = (
            _labelled_candidates(examples)
            .orderBy("draw")
            .limit(max_candidates)
            .collect()
        )
        rows = np.array([row.features for row in drawn])
        labels = np.array([row.label for row in drawn], bool)
        held = np.array([row.held for row in drawn], bool)
        trees = BoostedTrees.fit(rows[~held], labels[~held])

        margins, labels = trees.of_values(rows[held]), labels[held]
        calibration = Sigmoid.fit(margins, labels)
        chances = calibration.of_values(margins)
        kinds = np.array([row.kind for row in drawn], str)[held]
        thresholds = {
            kind: _select_min_cost_threshold(
                chances[kinds == kind], labels[kinds == kind], miss_cost
            )
            for kind in KINDS
        }
        return cls(trees, calibration, thresholds)

    def find(self, docs: DataFrame) -> DataFrame:
        """Add the ``spans`` of personal data in each whole ``text``, ordered by their start.

        A span has a ``kind``, a ``start`` and exclusive ``end`` in code points, ``certain``, and
        a ``probability``. Certain spans are all listed, even where they overlap; another is left
        out if it lies within a listed one. Null and empty texts have none, and each row is
        treated on its own. Other columns are kept, unless one is called ``spans``.
        """
        return unpack_rows(self._found(docs), spans=col("spans"))

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace what ``find`` finds in each ``text`` by its kind, as in ``[EMAIL]``.

        Overlapping spans are replaced as one, under the first kind. A null text stays null.
        """
        text, spans = col("row.text"), col("spans")
        redacted = when(size(spans) > 0, _redact_spans(text, spans)).otherwise(text)
        return unpack_rows(self._found(docs), text=redacted)

    def _found(self, docs: DataFrame) -> DataFrame:
        limits = map_from_arrays(
            lit([*self.thresholds]), lit([*self.thresholds.values()])
        )

        def judged(candidate: Column) -> Column:
            """Describe a span so that, of those with one start, the one to keep sorts first."""
            chance = self.calibration.of_column(
                bind(features(candidate), self.trees.of_column)
            )
            span = struct(
                *(
                    candidate[name].alias(name)
                    for name in ("kind", "start", "end", "certain")
                ),
                when(candidate["certain"], 1.0).otherwise(chance).alias("probability"),
            )
            order = array(candidate["start"], -candidate["end"], candidate["generator"])
            return struct(order.alias("order"), span.alias("span"))

        def taken(span: Column) -> Column:
            return span["certain"] | (span["probability"] >= limits[span["kind"]])

        # As a generator's result, the spans are found once however often they are used.
        spans = explode(array(bind(F.filter("judged", taken), _drop_covered_spans)))
        return (
            pack_rows(docs, find_candidates("text").alias("candidates"))
            .select(
                "row",
                sort_array(transform("candidates", judged))["span"].alias("judged"),
            )
            .select("row", spans.alias("spans"))
        )


def _labelled_candidates(examples: DataFrame) -> DataFrame:
    found = col("found")

    def covers(span: Column) -> Column:
        shared = least(span["end"], found["end"]) - greatest(
            span["start"], found["start"]
        )
        return shared >= _MIN_COVERAGE * (found["end"] - found["start"])

    hashed = examples.select("text", "spans", xxhash64("text").alias("hash"))
    return hashed.withColumn("found", explode(find_candidates("text"))).select(
        xxhash64("hash", found["generator"], found["start"]).alias("draw"),
        (pmod("hash", lit(3)) == 0).alias("held"),
        found["kind"].alias("kind"),
        features(found).alias("features"),
        coalesce(exists("spans", covers), lit(False)).alias("label"),
    )


def _select_min_cost_threshold(
    chances: np.ndarray, labels: np.ndarray, miss_cost: float
) -> float:
    """Return the threshold of least cost; among equals, the nearest to the theoretical one."""
    if not len(labels):
        return np.inf

    def cost(threshold: float) -> tuple[float, float]:
        taken = chances >= threshold
        errors = miss_cost * (labels & ~taken).sum() + (taken & ~labels).sum()
        return errors, abs(threshold - 1 / (1 + miss_cost))

    return float(min(_THRESHOLDS, key=cost))


def _preceding_max_end(spans: Column) -> Column:
    """Return, for each of the sorted spans and for the end, how far the earlier spans reach."""
    return array_prepend(prefix_scan(spans["end"], greatest), 0)


def _drop_covered_spans(spans: Column) -> Column:
    return bind(
        _preceding_max_end(spans),
        lambda reach: F.filter(
            spans, lambda span, at: span["certain"] | (span["end"] > reach[at])
        ),
    )


def _redact_spans(text: Column, spans: Column) -> Column:
    def rewritten(characters: Column) -> Column:
        def piece(reach: Column, span: Column) -> Column:
            kept = between(characters, reach, coalesce(span["start"], size(characters)))
            label = concat(lit("["), upper(span["kind"]), lit("]"))
            return concat_ws("", kept, when(span["start"] >= reach, label))

        return array_join(zip_with(_preceding_max_end(spans), spans, piece), "")

    # Cutting by position would walk the text from its start for every span.
    return bind(split(text, ""), rewritten)
