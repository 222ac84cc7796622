"""Physical plan checks: scans, Python, exchanges and windows where the work must stay spread."""

from __future__ import annotations

import re

from fleetstream.operators.latest import latest_per_key
from fleetstream.plans import locations, sensors, usage, vehicles
from fleetstream.schemas import SENSOR_TOPIC
from fleetstream.sources import logs
from fleetstream.sources.frames import SENSOR_READER_SCHEMA, decode_frames


def _plan(df, capsys):
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def _tree(plan):
    return plan.split("\n\n")[0]


def _indent(line):
    return len(line) - len(line.lstrip(" :|+-"))


def _first_exchange_children(tree):
    """For each scan, the operator right below the first exchange above it."""
    lines = [x for x in tree.splitlines() if x.strip()]
    children = []
    for j, line in enumerate(lines):
        if "Scan parquet" not in line:
            continue
        depth, child = _indent(line), line
        for i in range(j - 1, -1, -1):
            if _indent(lines[i]) < depth:
                depth = _indent(lines[i])
                if "Exchange" in lines[i] and "Broadcast" not in lines[i]:
                    children.append(child.strip(" :|+-"))
                    break
                child = lines[i]
    return children


def _counts(spark, data_dir):
    """What the table job computes before it fills its table."""
    return usage.log_usage_counts(logs.read_log(spark, data_dir, logs.SENSOR_LOG), usage.TABLE_RULES)


def test_usage_job_reads_once_without_python(spark, sf_small, capsys):
    rows = _tree(_plan(usage.usage_stats_table(spark, sf_small), capsys))
    assert "Scan ExistingRDD" in rows and "parquet" not in rows
    plan = _plan(_counts(spark, sf_small), capsys)
    assert len(re.findall(r"Scan parquet", _tree(plan))) == 1
    assert not re.search(r"Python|ArrowEval|MapInArrow|BatchEval", plan)
    assert "PushedFilters" in plan and "ReadSchema: struct<engine_temperature:int,average_rpm:int,rowtime" in plan


def test_copies_collapse_before_the_first_exchange(spark, sf_small, capsys):
    for df in (_counts(spark, sf_small), usage.readings_per_window(spark, sf_small),
               sensors.distinct_vehicles_per_window(spark, sf_small),
               sensors.late_readings_audit(spark, sf_small)):
        children = _first_exchange_children(_tree(_plan(df, capsys)))
        assert children and all(c.startswith("HashAggregate") for c in children), children


def test_tasks_that_read_files_do_not_hold_their_rows(spark, sf_small, capsys):
    log = logs.read_log(spark, sf_small, logs.SENSOR_LOG)
    for df in (usage.usage_category_per_reading(spark, sf_small),
               usage.distinct_vehicles_per_usage_window(spark, sf_small),
               vehicles.engine_heat_trend(spark, sf_small),
               latest_per_key(log, "vehicle_id", ["rowtime", "partition", "offset"], ["average_rpm"])):
        children = _first_exchange_children(_tree(_plan(df, capsys)))
        assert children and not any("Aggregate" in c or "Sort" in c for c in children), children


def test_spread_rows_are_the_same_rows(spark):
    rows = [(1, k // 3, None if k % 5 else k) for k in range(60)]
    df = spark.createDataFrame(rows, "partition int, offset long, value int")
    got = logs.spread(df)
    assert got.columns == df.columns and sorted(map(str, got.collect())) == sorted(map(str, df.collect()))


def _window_specs(plan):
    return re.findall(r"windowspecdefinition\(([^,]*)", plan)


def test_lateness_windows_are_partitioned(spark, sf_small, capsys):
    plan = _plan(sensors.late_readings_audit(spark, sf_small), capsys)
    specs = _window_specs(plan)
    assert specs and all(spec.startswith("partition#") for spec in specs)


def test_global_numbering_has_no_single_task_window_over_rows(spark, sf_small, capsys):
    plan = _plan(locations.row_number_event_time(spark, sf_small), capsys)
    assert "row_number()" not in plan
    # The one window without a partition runs over the per-range counts.
    assert [s.split("#")[0] for s in _window_specs(plan)] == ["_range"]
    assert "BroadcastExchange" in plan


def test_latest_pair_joins_per_vehicle_aggregates(spark, sf_small, capsys):
    rows = locations._latest_pairs(
        locations.newest_positions(spark.read.parquet(f"{sf_small}/vehicle_positions.parquet")),
        locations.newest_descriptions(spark.read.parquet(f"{sf_small}/vehicle_descriptions.parquet")))
    tree = _tree(_plan(rows, capsys))
    lines = [x for x in tree.splitlines() if x.strip()]
    join = next(i for i, x in enumerate(lines) if "Join" in x)
    below_join = "\n".join(lines[join + 1:])
    # Both join inputs are final per-vehicle aggregates over partial ones.
    assert len(re.findall(r"(?:Sort|Hash|ObjectHash)Aggregate", below_join)) >= 4


def test_decoding_keeps_python_to_one_arrow_batch_step(spark, sf_small, capsys):
    raw = logs.raw_records(spark, sf_small, SENSOR_TOPIC)
    plan = _plan(decode_frames(raw, logs.schema_registry(spark, sf_small), SENSOR_READER_SCHEMA), capsys)
    tree = _tree(plan)
    assert tree.count("MapInArrow") == 1
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|PythonUDF", plan)
    assert "BroadcastHashJoin" in tree
    assert "schema_json" not in plan


def test_position_scan_reads_only_joined_columns(spark, sf_small, capsys):
    pairs = locations.position_pairs(locations._positions(spark, sf_small),
                                     locations._descriptions(spark, sf_small))
    plan = _plan(pairs, capsys)
    schemas_read = re.findall(r"ReadSchema: (struct<.*>)", plan)
    position_scans = [s for s in schemas_read if "location" in s]
    assert position_scans and all(",ts:" not in s and "<ts:" not in s for s in position_scans)
