"""Tests that compare the profile of a prepared CSV with a pandas reference implementation."""

import pandas as pd

from latebird.plans.exploration import profile_csv
from latebird.plans.preparation import write_prepared_csv
from latebird.plans.preparation_sql import COMPLETED
from latebird.record import DESCRIPTIVE_NUMERIC_COLUMNS
from latebird.sources.tables import read_table
from tests.support import assert_same_rows, sql_rows


def compute_box_plot_stats(values: pd.Series) -> tuple:
    if values.empty:
        return 0, *[None] * 5, 0, 0
    q1, median, q3 = values.quantile([0.25, 0.5, 0.75])
    lower = q1 - 1.5 * (q3 - q1)
    upper = q3 + 1.5 * (q3 - q1)
    inliers = values[values.between(lower, upper)]
    return (
        len(values),
        q1,
        median,
        q3,
        inliers.min(),
        inliers.max(),
        sum(values < lower),
        sum(values > upper),
    )


def correlation(x: pd.Series, y: pd.Series) -> float | None:
    non_null_mask = x.notna() & y.notna()
    return (
        x.corr(y)
        if x[non_null_mask].nunique() > 1 and y[non_null_mask].nunique() > 1
        else None
    )


def test_profile_reports_box_statistics_and_correlations_for_each_numeric_column(
    spark, any_data_dir, tmp_path
):
    pdf = pd.DataFrame(
        sql_rows(any_data_dir, COMPLETED),
        columns=DESCRIPTIVE_NUMERIC_COLUMNS,
        dtype=float,
    )
    pdf["resdelay"] = pdf.arrdelay - pdf.depdelay
    pdf["speed"] = (60 * pdf.distance / pdf.crselapsedtime).where(
        pdf.crselapsedtime > 0
    )
    expected = [
        (
            name,
            *compute_box_plot_stats(values.dropna()),
            correlation(values, pdf.arrdelay),
            correlation(values, pdf.resdelay),
        )
        for name, values in pdf.items()
    ]
    write_prepared_csv(read_table(spark, any_data_dir, "flights"), str(tmp_path))
    assert_same_rows(profile_csv(spark, str(tmp_path / "prepared.csv")), expected)
