"""Generated sources, scalar expressions and user-writer hooks."""

import json
import os

from pyspark.sql import functions as F

from tests.compare import spark_rows
from tests.tables import SCHEMAS, readings_rows
from tidewater.functions.parsing import strict_integer
from tidewater.operators.udfs import RowWriter, foreach_writer, ship_by_value
from tidewater.sinks.files import write_labelled
from tidewater.sources.generated import from_rows, numbered
from tidewater.streaming.sources import table_stream

# The writer class below runs on Python workers, which cannot import this test module.
ship_by_value(__name__)


def test_from_rows_numbers_rows_in_list_order(spark):
    df = from_rows(spark, [("s1", 1, 1), ("s2", 2, 2), ("s3", 3, 3)], "id string, ts bigint, vc int")
    assert [tuple(r) for r in df.orderBy("seq").collect()] == [("s1", 1, 1, 0), ("s2", 2, 2, 1), ("s3", 3, 3, 2)]


def test_numbered_rows(spark):
    assert [r["value"] for r in numbered(spark, 10).orderBy("index").collect()] == [f"Number{i}" for i in range(10)]


def test_strict_integer_rules(spark):
    # Made-up level fields, padded and malformed.
    cases = {
        "15": 15, " 15": 15, "+12": 12, "-7": -7, "\t9\n": 9, "24 \r": 24, "007": 7,
        "12.5": None, "abc": None, "": None, "+": None, "1 2": None, "１２": None,
        "2147483647": 2147483647, "2147483648": None, "-2147483648": -2147483648, None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r.v: r.n for r in df.select("v", strict_integer("v", "int").alias("n")).collect()}
    assert got == cases
    big = spark.createDataFrame([("9223372036854775807",), ("9223372036854775808",)], "v string")
    assert [r.n for r in big.select(strict_integer("v", "bigint").alias("n")).collect()] == [9223372036854775807, None]


class JsonLinesWriter(RowWriter):
    """Writes each task's rows to its own JSON-lines file in a folder."""

    def __init__(self, folder):
        self.folder = folder

    def open(self, task):
        self.path = os.path.join(self.folder, f"part-{task}-{os.getpid()}-{id(self)}.jsonl")
        self.handle = open(self.path, "a")

    def write(self, batch):
        for rec in batch.to_dict("records"):
            self.handle.write(json.dumps({k: (v.isoformat() if hasattr(v, "isoformat") else v) for k, v in rec.items()}) + "\n")

    def close(self):
        self.handle.close()
        return {"detail": self.path}


def test_foreach_writer_sees_every_streamed_row(spark, tmp_path):
    src, out, ckpt = tmp_path / "src", tmp_path / "out", tmp_path / "ckpt"
    out.mkdir()
    rows = readings_rows([("a", i, i) for i in range(25)])
    spark.createDataFrame(rows, SCHEMAS["readings"]).repartition(3).write.parquet(str(src))
    stream = table_stream(spark, str(src), spark.createDataFrame([], SCHEMAS["readings"]).schema, None)
    folder = str(out)
    q = stream.writeStream.foreach(foreach_writer(lambda: JsonLinesWriter(folder))).option(
        "checkpointLocation", str(ckpt)
    ).trigger(availableNow=True).start()
    assert q.awaitTermination(120)
    q.stop()
    ids = sorted(json.loads(line)["reading_id"] for f in out.iterdir() for line in f.read_text().splitlines())
    assert ids == list(range(1, 26))


def test_labelled_table_round_trip(spark, tmp_path):
    df = spark.createDataFrame([("main", 1), ("alert", 1), ("main", 2)], "label string, reading_id bigint")
    write_labelled(df, str(tmp_path / "out"))
    assert sorted(p.name for p in (tmp_path / "out").iterdir() if p.is_dir()) == ["label=alert", "label=main"]
    assert spark_rows(spark.read.parquet(str(tmp_path / "out")).select("label", "reading_id")) == spark_rows(df)


def test_landed_lines_are_numbered_across_file_splits(spark, tmp_path):
    from tidewater.sources.inbox import read_landed_lines

    # Made-up inbox content with carriage returns, blank and repeated lines.
    lines = [f"ws-{i % 7},{1000 + i},{i % 13}" + ("\r" if i % 17 == 0 else "") for i in range(600)]
    lines[5] = ""
    lines[6] = lines[7]
    folder = tmp_path / "inbox" / "gw-a"
    folder.mkdir(parents=True)
    (folder / "big.csv").write_text("\n".join(lines) + "\n")
    (folder / "small.csv").write_text("a,1,2\nb,2,3")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1024")
    try:
        df = read_landed_lines(spark, str(tmp_path / "inbox"))
        got = {(r.file_name.rsplit("/", 1)[-1], r.line_no): r.line for r in df.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    want = {("big.csv", i + 1): x for i, x in enumerate(lines)}
    want.update({("small.csv", 1): "a,1,2", ("small.csv", 2): "b,2,3"})
    assert got == want


def test_rate_stream_numbers_rows_from_zero(spark, tmp_path):
    from tidewater.sources.generated import rate_stream

    out, ck = tmp_path / "out", tmp_path / "ck"
    q = (
        rate_stream(spark, 20)
        .writeStream.format("parquet")
        .option("path", str(out))
        .option("checkpointLocation", str(ck))
        .trigger(processingTime="1 second")
        .start()
    )
    try:
        q.awaitTermination(6)
    finally:
        q.stop()
    got = spark.read.parquet(str(out)).collect()
    assert got, "the generator produced no rows"
    assert all(r["value"] == f"Number{r['index']}" for r in got)
    assert min(r["index"] for r in got) == 0
