"""Feature vector assembly from mixed-type columns: cleaning, imputation, scaling and encoding."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, concat

from tunesift.functions.text import clear_placeholder
from tunesift.operators.encoding import Encoding, fit_encodings
from tunesift.operators.scaling import Scale, median_fill, scaled_vector
from tunesift.operators.statistics import summarise
from tunesift.session import run_concurrently


def _nullify_placeholders(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    string_cols = [
        name
        for name, data_type in df.dtypes
        if name in columns and data_type == "string"
    ]
    return df.withColumns({name: clear_placeholder(col(name)) for name in string_cols})


@dataclass(frozen=True)
class FeatureModel:
    """A fitted feature transformer. It only applies projections, so it also supports streaming."""

    scales: tuple[Scale, ...]
    encodings: tuple[Encoding, ...]
    clean: bool

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        numeric_cols: Sequence[str],
        categorical_cols: Sequence[str] = (),
        flag_cols: Sequence[str] = (),
        *,
        clean: bool = True,
    ) -> FeatureModel:
        """Fit medians, means, standard deviations and category levels on all rows of ``df``.

        If ``clean`` is set, placeholder strings are treated as missing and the medians of
        integer-valued columns are rounded to integers.
        """
        if clean:
            df = _nullify_placeholders(df, [*categorical_cols, *flag_cols])
        summaries, encodings = run_concurrently(
            df.sparkSession,
            lambda: summarise(df, numeric_cols, medians=True),
            lambda: fit_encodings(df, categorical_cols, flag_cols),
        )
        scales = [
            Scale.of(name, summary, median_fill(summary, keep_whole=clean) or 0.0)
            for name, summary in summaries.items()
        ]
        return cls(tuple(scales), tuple(encodings), clean)

    @property
    def columns(self) -> list[str]:
        """The model's input columns, one for each vector element in ``coded_vectors``."""
        return [transform.column for transform in (*self.scales, *self.encodings)]

    @property
    def position_names(self) -> list[str]:
        """The feature name for each vector element in ``vectors``."""
        encoded_names = [name for encoding in self.encodings for name in encoding.names]
        return [scale.column for scale in self.scales] + encoded_names

    def vectors(self, df: DataFrame, keep: Sequence[str] = ("row_id",)) -> DataFrame:
        """Return the ``keep`` columns and ``features``: z-scores followed by one-hot indicators."""
        subvectors = [
            scaled_vector(self.scales),
            *(encoding.vector() for encoding in self.encodings),
        ]
        return self._prepared(df).select(*keep, concat(*subvectors).alias("features"))

    def coded_vectors(
        self, df: DataFrame, keep: Sequence[str] = ("row_id",)
    ) -> DataFrame:
        """Build features like ``vectors``, but with ordinal encoding for use in decision trees."""
        codes = array(*[encoding.code() for encoding in self.encodings]).cast(
            "array<double>"
        )
        features = concat(scaled_vector(self.scales), codes)
        return self._prepared(df).select(*keep, features.alias("features"))

    def _prepared(self, df: DataFrame) -> DataFrame:
        return _nullify_placeholders(df, self.columns) if self.clean else df

    def to_json(self) -> str:
        """Serialize the model to JSON that ``from_json`` restores exactly."""
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, json_str: str) -> FeatureModel:
        """Deserialize a model from JSON."""
        payload = json.loads(json_str)
        scales = tuple(Scale(**scale) for scale in payload["scales"])
        encodings = tuple(
            Encoding(**{**encoding, "levels": tuple(encoding["levels"])})
            for encoding in payload["encodings"]
        )
        return cls(scales, encodings, payload["clean"])
