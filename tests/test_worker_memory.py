"""Tests that Python memory on executors stays bounded: few workers per task and low peak memory per worker."""

import inspect
import re
import tracemalloc
from collections.abc import Callable
from functools import partial
from itertools import batched

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from landtally.batches.decode import decode
from landtally.batches.steps import in_steps
from landtally.batches.tiling import split_into_tiles
from landtally.catalogue import discover_batch_jobs
from landtally.operators.nesting import ORIGIN_ROW_COLUMN, filter_and_nest
from landtally.operators.shapes import (
    UNBOUNDED_EXTENT,
    readable,
    tile_and_measure,
    tile_shapes,
    unreadable,
)
from landtally.operators.spatial_join import ZoneIndex, _is_match
from landtally.plans.annual_run import AnnualRun
from landtally.reports import builder
from landtally.reports.boundaries import Boundaries
from landtally.reports.candidates import candidates
from landtally.reports.labels import summarise_labels
from landtally.reports.scope import DEFAULT_ORGANISATION, Scope
from landtally.sources.datasets import HARVEST
from landtally.sources.warehouse import Warehouse
from tests.support.plans import get_formatted_plan

# Keep a reference to each Arrow memory pool, since a pool must outlive every buffer allocated from it.
POOLS: list[pa.MemoryPool] = []


def make_zigzag_lines(num_rows: int) -> tuple[pa.Array, pa.Array]:
    """Return a mix of long, null, short and malformed WKT lines, plus an all-false is-polygon array."""
    long_wkt = f"LINESTRING ({', '.join(f'{1 + i} {1 + i % 2}' for i in range(1000))})"
    return pa.array(
        [long_wkt, None, "LINESTRING (1 1, 2 2)", "LINESTRING (1"] * (num_rows // 4)
    ), pa.array([False] * num_rows)


def cut(geoms: pa.Array, solid: pa.Array) -> pa.Array:
    return split_into_tiles(geoms, solid, 4096.0, 0.0, UNBOUNDED_EXTENT)


def measure_peak_python_bytes(func, *columns: pa.Array) -> int:
    tracemalloc.start()
    try:
        func(*columns)
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("helper", [decode, cut])
def test_chunked_peak_memory_does_not_grow_with_batch_size(helper):
    def make_columns(num_rows: int) -> tuple[pa.Array, pa.Array]:
        wkts, is_polygon = make_zigzag_lines(num_rows)
        return (
            (wkts, is_polygon)
            if helper is decode
            else (decode(wkts, is_polygon).flatten(), is_polygon[: num_rows // 2])
        )

    small_batch = make_columns(800)
    large_batch = make_columns(4000)
    assert in_steps(helper)(*large_batch) == helper(*large_batch)
    assert len(in_steps(helper)(*(column[:0] for column in small_batch))) == 0
    assert measure_peak_python_bytes(
        in_steps(helper), *large_batch
    ) < 1.5 * measure_peak_python_bytes(in_steps(helper), *small_batch)


def test_tile_matching_peak_memory_does_not_grow_with_batch_size():
    def make_tile(wkt: str) -> pa.Array:
        is_polygon = pa.array([wkt.startswith("POLYGON")])
        return (
            cut(decode(pa.array([wkt]), is_polygon).flatten(), is_polygon)
            .flatten()
            .field("tile")
        )

    line_tile = make_tile(make_zigzag_lines(4)[0][0].as_py())
    zone_tile = make_tile("POLYGON ((5 0.5, 9 0.5, 9 9, 5 0.5))")

    def make_pairs(repeats: int) -> tuple[pa.Array, ...]:
        indices = pa.array([0, None, None] * repeats)
        return (
            pa.array([None, False, True] * repeats),
            line_tile.take(indices),
            zone_tile.take(indices),
            pa.array([False] * 3 * repeats),
        )

    assert _is_match(*make_pairs(500)).tolist() == [True, False, True] * 500
    assert measure_peak_python_bytes(
        _is_match, *make_pairs(500)
    ) < 1.5 * measure_peak_python_bytes(_is_match, *make_pairs(50))


def measure_peak_arrow_bytes(func: Callable[[], object]) -> int:
    """Return the peak bytes Arrow allocates while ``func`` runs; ``tracemalloc`` does not track these allocations."""
    original_pool = pa.default_memory_pool()
    POOLS.append(pa.proxy_memory_pool(original_pool))
    pa.set_memory_pool(POOLS[-1])
    try:
        func()
        return POOLS[-1].max_memory()
    finally:
        pa.set_memory_pool(original_pool)


@pytest.mark.parametrize("pairs_per_feature", [3, 10_000])
def test_tagging_does_not_copy_or_retain_batch_tiles(
    spark, monkeypatch, pairs_per_feature
):
    is_polygon = pa.array([False, True])
    wkts = pa.array(
        [make_zigzag_lines(4)[0][0].as_py(), "POLYGON ((5 0.5, 9 0.5, 9 9, 5 0.5))"]
    )
    tiles = cut(decode(wkts, is_polygon).flatten(), is_polygon).flatten().field("tile")
    predicate_cols = ["settled", "tile", "other", "must_overlap"]
    df = spark.range(0).selectExpr(
        *(f"id AS {name}" for name in (ORIGIN_ROW_COLUMN, "zones", *predicate_cols))
    )
    monkeypatch.setattr(type(df), "mapInArrow", lambda _, func, schema: func)
    map_func = filter_and_nest(df, "zones", _is_match, *predicate_cols)

    def make_batch(pair_ids: range) -> pa.RecordBatch:
        size = len(pair_ids)
        origin_ids = [pair_id // pairs_per_feature for pair_id in pair_ids]
        pair_columns = [
            pa.nulls(size, pa.bool_()),
            tiles.take([0] * size),
            tiles.take([1] * size),
            [False] * size,
        ]
        return pa.record_batch(
            [origin_ids, list(pair_ids), *pair_columns], names=df.columns
        )

    def measure_peak(size: int) -> int:
        input_batches = [
            make_batch(range(start, start + size)) for start in range(0, 3 * size, size)
        ]
        output_batches = []
        peak_bytes = measure_peak_arrow_bytes(
            lambda: output_batches.extend(map_func(iter(input_batches)))
        )
        expected = [
            list(zones) for zones in batched(range(3 * size), pairs_per_feature)
        ]
        assert pa.Table.from_batches(output_batches)["zones"].to_pylist() == expected
        return peak_bytes

    assert measure_peak(1000) < 1.5 * measure_peak(100)


@pytest.fixture
def worker_functions(monkeypatch) -> list[Callable]:
    """Capture the functions that operators wrap as Arrow UDFs."""
    captured_funcs = []
    original_arrow_udf = arrow_udf

    def arrow_udf_spy(func: Callable | str, result_type: str | None = None) -> Callable:
        if isinstance(func, str):
            return partial(arrow_udf_spy, result_type=func)
        captured_funcs.append(func)
        return original_arrow_udf(func, result_type)

    monkeypatch.setattr(F, "arrow_udf", arrow_udf_spy)
    return captured_funcs


def test_finding_unparseable_shapes_does_not_retain_parsed_geometries(
    spark, worker_functions
):
    wkt_df = spark.createDataFrame(
        enumerate(make_zigzag_lines(4)[0].to_pylist()), "objectid bigint, shape string"
    )
    assert sorted(unreadable(wkt_df, "LINESTRING").collect()) == [
        (1, None),
        (3, "LINESTRING (1"),
    ]
    [udf_func], small_batch, large_batch = (
        worker_functions,
        make_zigzag_lines(800),
        make_zigzag_lines(8000),
    )
    assert measure_peak_arrow_bytes(
        lambda: udf_func(*large_batch)
    ) < 1.5 * measure_peak_arrow_bytes(lambda: udf_func(*small_batch))


@pytest.mark.parametrize(
    "operator",
    [
        readable,
        partial(tile_shapes, cell_size=4096),
        partial(tile_and_measure, cell_size=4096, extent=UNBOUNDED_EXTENT),
    ],
    ids=["parsing", "tiling", "measuring"],
)
def test_udf_does_not_materialise_geometries_for_entire_batch(
    spark, worker_functions, operator
):
    rows = [
        (*row, "LINESTRING")
        for row in enumerate(make_zigzag_lines(1600)[0].to_pylist())
    ]
    result_df = operator(
        spark.createDataFrame(
            rows, "objectid bigint, shape string, shape_kind string"
        ).coalesce(1)
    )
    edge_count_expr = (
        "size(tile.sides)"
        if "tile" in result_df.columns
        else "size(geom.pieces[0][0]) - 1"
    )
    edge_counts_df = result_df.selectExpr(
        "objectid", f"{edge_count_expr} AS sides"
    ).where("sides > 0")
    assert sorted(edge_counts_df.collect()) == [
        (object_id, 1 if object_id % 4 else 999) for object_id in range(0, 1600, 2)
    ]
    [udf_func] = worker_functions

    def run_udf(columns: tuple[pa.Array, pa.Array]) -> None:
        results = (
            udf_func(iter([columns]))
            if inspect.isgeneratorfunction(udf_func)
            else [udf_func(*columns)]
        )
        assert sum(map(len, results)) == len(columns[0])

    assert measure_peak_arrow_bytes(
        partial(run_udf, make_zigzag_lines(8000))
    ) < 1.5 * measure_peak_arrow_bytes(partial(run_udf, make_zigzag_lines(1600)))


def count_python_operators(df) -> int:
    return len(
        re.findall(
            r"^\(\d+\) (?:ArrowEvalPython|MapInArrow)",
            get_formatted_plan(df),
            re.MULTILINE,
        )
    )


def test_summarise_labels_uses_two_python_operators(spark, awkward):
    warehouse = Warehouse(spark, awkward.folder)
    blocks_df = candidates(warehouse, HARVEST, Scope())
    boundaries = Boundaries(warehouse, DEFAULT_ORGANISATION)
    assert count_python_operators(summarise_labels(blocks_df, boundaries)) == 2


def test_label_nation_names_uses_two_python_operators(spark, awkward):
    assert (
        count_python_operators(
            discover_batch_jobs()["label_nation_names"](spark, awkward.folder)
        )
        == 2
    )


def test_harvest_history_uses_one_python_operator(spark, awkward):
    assert (
        count_python_operators(
            discover_batch_jobs()["landscape_unit_harvest_history"](
                spark, awkward.folder
            )
        )
        == 1
    )


def test_distance_tolerance_adds_no_python_operator(spark):
    def make_wkt_df(key_col: str, geom_type: str, wkt_by_key: dict[int, str]):
        return spark.createDataFrame(
            [(*row, geom_type) for row in wkt_by_key.items()],
            [key_col, "shape", "shape_kind"],
        )

    zones_df = readable(
        make_wkt_df(
            "zone_id",
            "POLYGON",
            dict.fromkeys((1, 2), "POLYGON ((0 0, 100 0, 100 90, 0 90, 0 0))"),
        )
    )
    lines_df = make_wkt_df(
        "gap",
        "LINESTRING",
        {gap: f"LINESTRING ({100 + gap} 50, 200 50)" for gap in (-5, 0, 10, 11)},
    )
    tagged_df = ZoneIndex(zones_df, reach=10.0).tag(
        lines_df, must_overlap="zone_id = 2"
    )
    assert count_python_operators(tagged_df) == 2
    zone_ids_by_gap = dict(
        tagged_df.selectExpr("gap", "sort_array(zones.zone_id)").collect()
    )
    assert zone_ids_by_gap == {-5: [1, 2], 0: [1], 10: [1], 11: []}


@pytest.fixture
def report_workers(monkeypatch) -> list[int]:
    """Record the number of Python operators in each plan that the report builder checkpoints."""
    counts = []
    original_checkpoint = builder.checkpoint
    monkeypatch.setattr(
        builder,
        "checkpoint",
        lambda df: counts.append(count_python_operators(df)) or original_checkpoint(df),
    )
    return counts


def test_summary_rollup_uses_two_python_operators(spark, awkward, report_workers):
    discover_batch_jobs()["report_summary_rollup"](spark, awkward.folder)
    assert report_workers == [2]


def test_backfill_uses_two_python_operators_per_pass(spark, awkward, report_workers):
    discover_batch_jobs()["harvest_report_backfill"](spark, awkward.folder)
    assert set(report_workers) == {2}


def test_annual_run_with_snapshots_uses_two_python_operators_per_pass(
    spark, awkward, report_workers, tmp_path
):
    run = AnnualRun(
        Warehouse(spark, awkward.folder),
        str(tmp_path / "run"),
        snapshots=str(tmp_path / "pins"),
    )
    run.begin_attempt().finish(HARVEST)
    assert set(report_workers) == {2}
