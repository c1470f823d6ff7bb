"""Test that family curves are sliced from sorted rows and stored without needless encoding."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from skycurves import schemas
from skycurves.operators.family_curves import join_light_curves
from skycurves.plans import ingest
from skycurves.plans.conversion import Conversion
from skycurves.plans.refresh import RefreshedIngest
from skycurves.queries.inputs import Inputs
from skycurves.scaling import arrays
from skycurves.session import overridden
from tests.test_physical_plans import get_query_plan


@pytest.mark.parametrize("batch", [1, 4, 10_000])
def test_slices_match_collected_arrays_across_batch_boundaries(either_session, batch):
    group_sizes = {None: 3, 1: 4, 2: 1, 3: 11, 4: 2, 5: 30}
    detections = [
        (
            key,
            None if n % 5 == 1 else float(n % 3),
            n,
            None if key == 4 or n == 2 else n / 4,
        )
        for key, size in group_sizes.items()
        for n in range(size)
    ]
    df = either_session.createDataFrame(
        [*detections, *detections[::7]],
        "source long, mjd double, det_id long, ra double",
    )
    sort_columns = ["mjd", "det_id"]
    columns = ["mjd", "det_id"]
    aggregations = {"ra": F.avg("ra"), "size": F.count("*")}
    spark_conf = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": str(batch),
        "spark.sql.shuffle.partitions": "2",
    }
    with overridden(either_session, spark_conf):
        expected = arrays.collect_arrays(
            df, ["source"], sort_columns, columns, aggregations
        )
        actual = arrays.collect_arrays_with_means(
            df, "source", sort_columns, columns, ["ra"], "size"
        )
        assert actual.dtypes == expected.dtypes
        assert sorted(actual.collect(), key=str) == sorted(expected.collect(), key=str)


def test_light_curve_join_avoids_collect_list(spark, awkward):
    inputs = Inputs(spark, awkward)
    assert "collect_list" not in get_query_plan(
        join_light_curves(inputs.accepted, inputs.pairs)
    )


def test_measurements_are_written_without_dictionary_encoding(spark, awkward, tmp_path):
    work_dir = tmp_path / "night 1+2 at 50%"
    Conversion(spark, awkward, str(work_dir)).run()
    ingest.crossmatch(spark, str(work_dir))
    curves = ingest.joindata(spark, str(work_dir))
    job = RefreshedIngest(spark, str(work_dir))
    job.refresh(
        awkward,
        Conversion(spark, awkward, str(work_dir)).matchfiles().select("file_id"),
    )
    assert job.curves().count() == curves.count()

    measurement_columns = {
        "det_id",
        "ra",
        "dec",
        "psfmag",
        "psfmag.list.element",
        "mag.list.element",
    }
    measurement_columns |= {f"mag_{band}" for band in schemas.FILTERS.values()}
    for pattern in ("*/*/*_data.parquet", ingest.BIG_JOIN, "changed_curves/*"):
        chunks = [
            chunk
            for part_file in work_dir.glob(f"{pattern}/*.parquet")
            for row_group in pq.read_metadata(part_file).to_dict()["row_groups"]
            for chunk in row_group["columns"]
            if chunk["path_in_schema"] in measurement_columns
        ]
        assert chunks and not any(chunk["has_dictionary_page"] for chunk in chunks)
