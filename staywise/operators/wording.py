"""Agent-facing display labels for matrix columns, based on the ``model_features`` data dictionary."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession

from staywise.operators.encoding import MAX_TEXT_VALUES, Encoder
from staywise.session import create_local_df
from staywise.sources.releases import Release
from staywise.sources.scratch import collect_bounded
from staywise.sources.tables import read_if_present

# Column name suffix -> label template, for columns without a phrase.
_SUFFIX_TEMPLATES = {
    "_No internet service": "{} (not available)",
    "_No phone service": "{} (not available)",
    "_Yes": "has {}",
    "_No": "no {}",
}


class FeatureLabel(NamedTuple):
    """A matrix column's display label and the business concept it shares with other columns (None if ungrouped)."""

    label: str
    concept: str | None


@dataclass(frozen=True)
class Dictionary:
    """The rows of ``model_features`` keyed by feature, in code point order. Empty if the table does not exist."""

    entries: dict[str, Row]

    @classmethod
    def read(cls, spark: SparkSession, source: str) -> "Dictionary":
        rows = collect_bounded(
            read_if_present(spark, source, "model_features"),
            MAX_TEXT_VALUES,
            "model features",
        )
        return cls(
            {row.feature: row for row in sorted(rows, key=lambda row: row.feature)}
        )

    def wording(self, encoder: Encoder) -> tuple[FeatureLabel, ...]:
        """Return each column's label. An unlisted category inherits its source column's first concept in sort order."""
        concept_by_source: dict[str, str] = {}
        for column, entry in zip(
            Encoder.unscaled(self.entries).columns, self.entries.values()
        ):
            if column.is_indicator and entry.concept is not None:
                concept_by_source[column.source] = min(
                    concept_by_source.get(column.source, entry.concept), entry.concept
                )
        return tuple(
            (
                FeatureLabel(
                    get_display_label(column.name, entry.phrase), entry.concept
                )
                if (entry := self.entries.get(column.name))
                else FeatureLabel(
                    get_display_label(column.name, None),
                    concept_by_source.get(column.source),
                )
            )
            for column in encoder.columns
        )

    def describe(self, spark: SparkSession, encoder: Encoder) -> DataFrame:
        """Return one row per matrix column with its label, concept, and ``listed`` and ``shown_at_zero`` flags."""
        rows = [
            (
                slot,
                column.name,
                column.name in self.entries,
                *feature_label,
                column.shown_at_zero,
            )
            for slot, (column, feature_label) in enumerate(
                zip(encoder.columns, self.wording(encoder))
            )
        ]
        schema = "slot int, feature string, listed boolean, label string, concept string, shown_at_zero boolean"
        return create_local_df(spark, rows, schema)


def get_display_label(name: str, phrase: str | None) -> str:
    """Return ``phrase`` if provided, otherwise a readable label derived from the column name."""
    if phrase is not None:
        return phrase
    suffix = next((suffix for suffix in _SUFFIX_TEMPLATES if name.endswith(suffix)), "")
    return (
        _SUFFIX_TEMPLATES.get(suffix, "{}")
        .format(name.removesuffix(suffix))
        .replace("_", " ")
    )


def save_encoder_with_labels(
    release: Release, encoder: Encoder, dictionary: Dictionary
) -> None:
    """Save an encoder and the feature labels used to explain models trained on it."""
    encoder.save(release)
    release.write_json(
        "wording",
        [feature_label._asdict() for feature_label in dictionary.wording(encoder)],
    )


def load_feature_labels(release: Release) -> tuple[FeatureLabel, ...] | None:
    """Load the labels written by ``save_encoder_with_labels``, or return None if the release has none."""
    return (
        tuple(FeatureLabel(**entry) for entry in release.read_json("wording"))
        if release.has("wording.json")
        else None
    )
