"""Named files are written atomically, even if the writing task fails."""

import gzip
from itertools import islice
from unittest import mock

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, expr, lit

from rateatlas.sources import files
from rateatlas.sources.files import write_files
from rateatlas.tasks import consume_rows


def consume_and_die(rows, consume):
    def fail_after_two_parts(parts):
        yield from islice(parts, 2)
        for _ in parts:
            raise OSError("executor lost")

    consume_rows(rows, lambda parts: consume(fail_after_two_parts(parts)))


@pytest.mark.parametrize(
    "name, read", [("a.json", bytes), ("a.json.gz", gzip.decompress)]
)
def test_task_that_fails_mid_file_can_be_retried(spark, tmp_path, name, read):
    def write():
        write_files(
            spark.range(5), str(tmp_path), lit(name), expr("string(id)"), col("id")
        )

    with mock.patch.object(files, "consume_rows", consume_and_die):
        with pytest.raises(PythonException, match="executor lost"):
            write()
    assert [path.name[0] for path in tmp_path.iterdir()] == ["."]

    write()
    written_at = (tmp_path / name).stat().st_mtime_ns
    write()
    assert read((tmp_path / name).read_bytes()) == b"01234"
    assert (tmp_path / name).stat().st_mtime_ns == written_at


def test_writer_batch_size_is_bounded_for_long_strings(spark, tmp_path):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    def record_batch_sizes(df, _):
        batch_sizes.extend(
            row.size for row in df.mapInArrow(get_batch_sizes, "size long").collect()
        )

    batch_sizes = []
    text = expr("repeat(md5(string(id)), 3000)")
    with mock.patch.object(files, "consume_rows", record_batch_sizes):
        write_files(spark.range(200), str(tmp_path), lit("a.json"), text, col("id"))
    assert sum(batch_sizes) > 18 * 2**20 and max(batch_sizes) < 4 * 2**20
