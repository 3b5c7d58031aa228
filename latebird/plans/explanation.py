"""Model interpretation: coefficients, decision rules and feature importances."""

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession

from latebird.catalog import job
from latebird.functions.cells import all_not_null
from latebird.models.algorithms import LINEAR_GRID
from latebird.models.elastic_net import (
    DesignSums,
    fit_elastic_net,
    elastic_net_objective,
)
from latebird.models.grouped import fit_per_group
from latebird.models.least_squares import forward_selection, fit_least_squares
from latebird.models.trees import (
    TreeFit,
    TreeLearner,
    binned_rows,
    describe_nodes,
    forest,
    single_tree,
)
from latebird.operators.moments import Moments, compute_moments
from latebird.plans.preparation import completed, completed_flights
from latebird.plans.processing import SEED, model_rows, materialize_model_rows
from latebird.record import DESCRIPTIVE_NUMERIC_COLUMNS, FEATURES, LABEL
from latebird.sources.storage import scratch_scope
from latebird.sources.tables import read_table, create_small_dataframe

# Year and flight number are identifiers rather than measurements.
CANDIDATE_FEATURES = tuple(
    name
    for name in DESCRIPTIVE_NUMERIC_COLUMNS
    if name not in ("year", "flightnum", LABEL)
)


def model_moments(raw: DataFrame) -> Moments:
    """Compute the moments of the four features and the label over all model rows."""
    return compute_moments(model_rows(raw), [*FEATURES, LABEL])


def candidate_moments(raw: DataFrame) -> Moments:
    """Compute the moments of the candidate features and the label over completed flights with no null candidates."""
    return compute_moments(
        completed(raw).filter(all_not_null(CANDIDATE_FEATURES)),
        [*CANDIDATE_FEATURES, LABEL],
    )


@job
def linear_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients of a least-squares fit of arrival delay on all model rows."""
    moments = model_moments(read_table(spark, data_dir, "flights"))
    rows = []
    if moments.n:
        model = fit_least_squares(moments)
        rows = [
            (*term, moments.n, model.rmse(moments), model.r2(moments))
            for term in model.terms()
        ]
    return create_small_dataframe(
        spark,
        rows,
        "term string, coefficient double, n_rows bigint, rmse double, r2 double",
    )


@job
def elastic_net_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the linear model over the regularization grid, to show how ridge and lasso shrink the coefficients."""
    moments = model_moments(read_table(spark, data_dir, "flights"))
    rows = []
    for params in LINEAR_GRID if moments.n else []:
        model = fit_elastic_net(DesignSums.without_levels(moments), **params)
        objective = elastic_net_objective(model, moments, **params)
        rows.append(
            (*params.values(), model.intercept, *model.coefficients.values(), objective)
        )
    columns = [
        "reg_param",
        "elastic_net",
        "intercept",
        *(f"coef_{name}" for name in FEATURES),
        "objective",
    ]
    return create_small_dataframe(
        spark, rows, ", ".join(f"{name} double" for name in columns)
    )


@job
def forward_feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run greedy forward selection, adding at each step the feature that most reduces the linear model's RMSE."""
    moments = candidate_moments(read_table(spark, data_dir, "flights"))
    steps = forward_selection(moments) if moments.n else []
    rows = [
        (round_number, feature, rmse, moments.n)
        for round_number, (feature, rmse) in enumerate(steps, start=1)
    ]
    return create_small_dataframe(
        spark, rows, "round_number int, feature string, rmse double, n_rows bigint"
    )


@job
def linear_models_by_origin(
    spark: SparkSession, data_dir: str, min_rows: int = 30
) -> DataFrame:
    """Fit a linear model per origin, to compare the effects of departure delay and taxi time across airports."""
    features = ["depdelay", "taxiout"]
    flights = completed_flights(spark, data_dir).filter(
        all_not_null(["origin", *features])
    )
    return fit_per_group(flights, ["origin"], features, LABEL, min_rows)


def _grow(
    df: DataFrame, estimators: list[Estimator], max_depth: int, max_bins: int
) -> TreeFit | None:
    with binned_rows(
        df, FEATURES, LABEL, [max_bins], SEED if len(estimators) > 1 else None
    ) as binned:
        if not binned.moments:
            return None
        return TreeLearner(binned, estimators).fit(
            {"max_depth": max_depth, "max_bins": max_bins}, binned.moments
        )


@job
@scratch_scope()
def tree_nodes(
    spark: SparkSession, data_dir: str, max_depth: int = 5, max_bins: int = 15
) -> DataFrame:
    """Fit a regression tree on all model rows and return its nodes as a table of human-readable rules."""
    train_df = materialize_model_rows(
        read_table(spark, data_dir, "flights"), train_share=1
    )
    tree = _grow(train_df, single_tree(SEED), max_depth, max_bins)
    return describe_nodes(train_df, LABEL, tree.splits() if tree else {})


@job
@scratch_scope()
def forest_feature_importance(
    spark: SparkSession, data_dir: str, max_depth: int = 10, max_bins: int = 15
) -> DataFrame:
    """Fit a random forest on all model rows and rank the features by importance."""
    train_df = materialize_model_rows(
        read_table(spark, data_dir, "flights"), train_share=1
    )
    model = _grow(train_df, forest(SEED), max_depth, max_bins)
    n_rows = train_df.count()
    importances = model.importances() if model else dict.fromkeys(FEATURES, 0.0)
    ranked_features = sorted(FEATURES, key=lambda name: (-importances[name], name))
    rows = [
        (name, importances[name], rank, n_rows)
        for rank, name in enumerate(ranked_features, start=1)
    ]
    return create_small_dataframe(
        spark,
        rows,
        "feature string, importance double, row_position int, n_rows bigint",
    )
