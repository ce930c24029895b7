"""Ridge regression on bag-of-words features of a laptop's description.

Tokens such as a processor's family and clock speed recur across product names, so the model can
generalize to unseen values. A null or entirely unknown value contributes no signal.

Tokens are mapped to features with the hashing trick, so none is dropped and no vocabulary is built.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF, SQLTransformer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from specworth.distributed.workspace import cached, materialize

_NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"


def _prefix_words(prefix: str, text: str) -> str:
    """Return SQL that prepends ``prefix``, the source column's name, to every word of ``text``."""
    normalized = f"replace({text}, '{_NO_BREAK_SPACE}', ' ')"
    return f"{prefix} || ':' || replace({normalized}, ' ', ' ' || {prefix} || ':')"


def _tokenize(*prefixed_texts: str) -> str:
    return f"split(lower(concat_ws(' ', {', '.join(prefixed_texts)})), ' ')"


@dataclass(frozen=True)
class BagOfWordsRegression:
    """A regression model defined by its label and input text columns.

    ``label`` is a SQL expression for the target, and ``inverse`` names the SQL function that
    transforms predictions back to the scale of the ``output`` column.
    """

    label: str
    inverse: str
    output: str
    texts: Sequence[str]
    # Number of hash buckets. Colliding tokens share a coefficient.
    weights: int = 2**18
    max_iterations: int = 30
    # L2 penalty as a pseudo-count of rows pulling each coefficient to 0; mainly affects rare tokens.
    prior_rows: float = 10.0

    def fit(self, df: DataFrame) -> PipelineModel:
        """Train on ``df``, first aggregating rows with identical texts into weighted examples."""
        examples = materialize(
            df.groupBy(*self.texts).agg(
                expr(f"avg({self.label}) AS label"), count("*").alias("copies")
            )
        )
        mean, mean_square = (
            f"sum(copies * pow(label, {n})) / sum(copies)" for n in (1, 2)
        )
        row_count, min_label, max_label, label_stddev = examples.selectExpr(
            "sum(copies)",
            "min(label)",
            "max(label)",
            f"sqrt(abs({mean_square} - pow({mean}, 2)))",
        ).first()
        if not row_count:
            raise ValueError(f"there are no rows to learn {self.output} from")

        words_sql = _tokenize(
            *(_prefix_words(f"'{column}'", column) for column in self.texts)
        )
        feature_stages = [
            SQLTransformer(statement=f"SELECT *, {words_sql} AS words FROM __THIS__"),
            HashingTF(
                numFeatures=self.weights,
                binary=True,
                inputCol="words",
                outputCol="features",
            ),
        ]
        train_df = (
            PipelineModel(feature_stages)
            .transform(examples)
            .select("features", "label", "copies")
        )
        ridge = LinearRegression(
            weightCol="copies",
            solver="l-bfgs",
            maxIter=self.max_iterations,
            standardization=False,
            # MLlib divides the penalty by the label's standard deviation.
            regParam=self.prior_rows / row_count * label_stddev,
        )
        with cached(train_df):
            ridge_model = ridge.fit(train_df)
        # Clip to the training label range to keep the output plausible for any input.
        output_sql = (
            f"{self.inverse}(greatest(least(prediction, {max_label}D), {min_label}D))"
        )
        output_stage = SQLTransformer(
            statement=f"SELECT *, {output_sql} AS {self.output} FROM __THIS__"
        )
        return PipelineModel([*feature_stages, ridge_model, output_stage])

    def predict(self, model: PipelineModel, df: DataFrame) -> DataFrame:
        """Add the ``output`` column to ``df``."""
        return model.transform(df).select(*df.columns, self.output)
