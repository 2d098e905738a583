"""Files of other tools, read and written: small odd ones made up for the tests."""

from __future__ import annotations

import glob
import json
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from tessera.plans import bench, imports
from tessera.sources import files
from tests.oracle import assert_same, duck


def put(folder, name: str, text: str) -> str:
    (folder / name).write_bytes(text.encode())
    return str(folder)


def test_instructions_from_both_kinds_of_files(spark, tmp_path):
    folder = tmp_path / "in"
    folder.mkdir()
    put(folder, "a b.json", json.dumps([{"rec_id": 2, "instruction": " 007 ", "output": "x\r\ny", "category": ""}, {"rec_id": 4, "instruction": "only"}, 5], indent=1))
    put(folder, "lines.json", '\n{"rec_id": 1, "instruction": "12", "output": "é"}\n{"rec_id": 3, "instr\n{"rec_id": "x", "instruction": "a", "output": "b"}\n{"rec_id": 5, "instruction": "i", "output": "", "other": [1]}\n')
    put(folder, "broken.json", '[{"rec_id": 6, "instruction": "i", "output": "o"},\n{"rec_id": 8, "instruction": "i", "output": "o"},\n{"rec_id": 10, "ins')
    records = imports.import_instructions(spark, str(folder), str(tmp_path / "out")).orderBy("rec_id").collect()
    assert [tuple(r) for r in records] == [(1, "12", "é", None), (2, " 007 ", "x\r\ny", ""), (5, "i", "", None), (6, "i", "o", None), (8, "i", "o", None)]
    rejected = spark.read.parquet(str(tmp_path / "out" / "rejected")).groupBy("reason").count().collect()
    assert {r.reason: r["count"] for r in rejected} == {"broken record": 4, "no output": 1}


def test_lines_keep_their_order_over_many_tasks(spark, tmp_path):
    texts = [f"line {i} " + "x" * (i % 50) for i in range(6000)]
    put(tmp_path, "tasks.txt", "\n".join(texts))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        lines, count = files.numbered_lines(spark, str(tmp_path))
        assert lines.rdd.getNumPartitions() > 3
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert count == 6000 and [r.text for r in lines.orderBy("line_no").collect()] == texts


def test_completion_tasks_need_six_lines_each(spark, tmp_path):
    put(tmp_path, "tasks.txt", "ctx\n2\na\n\nc\nd\nctx 2\n0\n1\n2\n3\n4\n")
    tasks = imports.import_completion_tasks(spark, str(tmp_path)).orderBy("task_no").collect()
    assert [tuple(t) for t in tasks] == [(0, "ctx", 2, ["a", "", "c", "d"]), (1, "ctx 2", 0, ["1", "2", "3", "4"])]
    put(tmp_path, "more.txt", "one line\n")
    with pytest.raises(ValueError, match="13 lines"):
        imports.import_completion_tasks(spark, str(tmp_path))


def test_cloze_lines(spark, tmp_path):
    folder = tmp_path / "in"
    folder.mkdir()
    put(folder, "tasks.csv", '1,"He, or _ she, won",he,"a, b", 2x\n2,no gap,a,b,1\n3,a _ b,c,d,3\n4,a _,b\n5,_,,,1,more\n6,"open _,a,b,1\n')
    tasks = imports.import_cloze_tasks(spark, str(folder), str(tmp_path / "out")).orderBy("index").collect()
    assert [tuple(t) for t in tasks] == [(1, "He, or ", " she, won", "he", '"a, b"', 2), (5, "", "", "", "", 1)]
    assert spark.read.parquet(str(tmp_path / "out" / "rejected")).count() == 4


def test_prompt_sizes(spark):
    texts = {"": 1, None: 1, "a b": 2, "it's, \"so\"? ok.": 9, "\n\x0b": 3, "a;b": 1}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", imports.prompt_size(F.col("t")).alias("n")).collect()
    assert {r.t: r.n for r in rows} == texts


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_exported_runs_come_back(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(bench.bench_result_export(spark, base), duck(base), bench.BENCH_RESULT_EXPORT_SQL)


def test_odd_texts_survive_every_format(spark, tmp_path, sf0001):
    texts = [None, "", "null", "NULL", '"', "a,b", "it's", "back\\slash\\", "two\nlines\r\nand", "  ends  ", "\\N", "é中🙂", "'); DROP TABLE bench_results; --"]
    runs = spark.read.parquet(f"{sf0001}/bench_results.parquet").limit(1).drop("run_id", "cpu_info")
    runs = spark.createDataFrame(list(enumerate(texts)), "run_id long, cpu_info string").crossJoin(runs)
    back = bench.export_runs(runs, str(tmp_path))
    for name, rows in back.items():
        assert {r.run_id: r.cpu_info for r in rows.collect()} == dict(enumerate(texts)), name
    db = duckdb.connect()
    for script in glob.glob(f"{tmp_path}/sql/part-*"):
        with open(script, encoding="utf-8", newline="") as f:
            db.execute(f.read())
    assert dict(db.sql("select run_id, cpu_info from bench_results").fetchall()) == dict(enumerate(texts))
    for part in glob.glob(f"{tmp_path}/json/part-*"):
        with open(part, encoding="utf-8") as f:
            assert isinstance(json.load(f), list)
