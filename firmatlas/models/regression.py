"""Logistic regression on categorical traits, fitted by MLlib and applied as a column expression.

With one value set per trait, a prediction is a few array lookups. Generated code does those many
times faster than the fitted model, which builds a vector for every row.
"""

import json
from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmatlas.workspace import ScratchSpace, materialize

REGULARISATION = 0.01
MAX_ITERATIONS = 20
# Training stops once an iteration improves the loss by less than this share.
TOLERANCE = 1e-3


def with_margins(
    rows: DataFrame, traits: Sequence[str], label: Column, classes: int
) -> DataFrame:
    """Learn the ``label`` from the rows that have one, and give all rows ``margins`` for it.

    Traits are small integers or booleans, and may be null. Labels count from 0. ``margins`` takes
    the place of the traits, with one number per class; the difference of two is their log-odds.
    Every value that an example has gets weights of its own, and any other value weighs nothing.
    """
    values = {
        trait: F.coalesce(F.col(trait).cast("smallint"), F.lit(-1)) for trait in traits
    }
    coded = materialize(rows.withColumns({"_label": label.cast("double"), **values}))
    is_example = F.isnotnull("_label")
    seen = coded.filter(is_example).agg(*map(F.collect_set, traits)).first()
    margins = [F.lit(0.0)] * classes
    if any(seen):
        coded = coded.withColumns(
            {trait: _category_index(trait, own) for trait, own in zip(traits, seen)}
        )
        model = _fit(coded.filter(is_example), traits, 1 + max(map(len, seen)), classes)
        margins = _compute_margins(model, traits)
    return coded.withColumn("margins", F.array(*margins)).drop("_label", *traits)


def _fit(
    examples: DataFrame, traits: Sequence[str], slots: int, classes: int
) -> LogisticRegressionModel:
    """Examples with equal traits and label count as one, with a weight."""
    weighted = examples.groupBy(*traits, "_label").count()
    declared = [_nominal_feature(trait, slots) for trait in traits]
    weighted = weighted.select(*declared, _nominal_feature("_label", classes), "count")
    encoded = [f"{trait}_encoded" for trait in traits]
    stages = [
        OneHotEncoder(inputCols=list(traits), outputCols=encoded, dropLast=False),
        VectorAssembler(inputCols=encoded, outputCol="features"),
    ]
    vectors = Pipeline(stages=stages).fit(weighted).transform(weighted)
    # The binomial family would predict the second class if all examples were of the first.
    regression = LogisticRegression(
        family="multinomial",
        labelCol="_label",
        weightCol="count",
        regParam=REGULARISATION,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
    )
    # Every iteration ships the lineage of its input, which would carry a name for each weight.
    unnamed = vectors.select("features", "_label", "count").withMetadata("features", {})
    with ScratchSpace(examples.sparkSession) as scratch:
        return regression.fit(scratch.table(unnamed))


def _compute_margins(
    model: LogisticRegressionModel, traits: Sequence[str]
) -> list[Column]:
    slots = [F.col(trait) for trait in traits]
    weights = model.coefficientMatrix.toArray().reshape(
        model.numClasses, len(traits), -1
    )
    return [
        sum(
            (
                _array_literal(table, "double")[slot]
                for table, slot in zip(tables, slots)
            ),
            F.lit(bias),
        )
        for bias, tables in zip(
            model.interceptVector.toArray().tolist(), weights.tolist()
        )
    ]


def _category_index(trait: str, values: Sequence[int]) -> Column:
    """A value's place among the given ones, counted from 1, or else 0."""
    return F.array_position(_array_literal(sorted(values), "int"), F.col(trait)).cast(
        "int"
    )


def _nominal_feature(name: str, choices: int) -> Column:
    """Declaring the number of choices keeps a place for those that no example has."""
    return F.col(name).alias(
        name, metadata={"ml_attr": {"type": "nominal", "num_vals": choices}}
    )


def _array_literal(numbers: Sequence[float], element_type: str) -> Column:
    """An array literal. As JSON it reaches the JVM in one call, instead of one per number."""
    return F.from_json(F.lit(json.dumps(numbers)), f"array<{element_type}>")
