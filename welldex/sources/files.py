"""Text files with given names, written by tasks into one folder.

Spark's own writers choose the names of their files.  Here each task writes through
pyarrow, which reaches shared disks, HDFS and object stores, to a temporary name and moves the
file when it is complete.  A large file comes in parts that many tasks have made.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame

from ..shipping import ship_by_value

#: Characters that a part grows to before the next one starts.
PART = 1 << 20


def store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``uri`` and the path in it; ``file:/x`` and plain paths are shared disks."""
    if "://" not in uri:
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _write(rows: Iterable, out_dir: str) -> None:
    """Write rows (``file``, ``text``), those of one file next to each other."""
    system, root = store(out_dir)
    name = out = temporary = None

    def finish() -> None:
        if out is not None:
            out.close()
            system.move(temporary, f"{root}/{name}")

    end = ""
    for row in rows:
        if row.file != name:
            finish()
            name, end = row.file, ""
            system.create_dir(f"{root}/{name}".rpartition("/")[0], recursive=True)
            temporary = f"{root}/{name}.{uuid.uuid4().hex}.tmp"
            out = system.open_output_stream(temporary)
        out.write(joined(end, row.text).encode())
        end = row.text[-1:] or end
    finish()


def joined(before: str, text: str) -> str:
    """``text`` as it stands after ``before``: a list's first element has no comma before it."""
    return text[1:] if text.startswith(",") and before.endswith(("[", "{")) else text


def _folder(out_dir: str, mode: str) -> None:
    system, root = store(out_dir)
    if mode != "overwrite" and system.get_file_info(fs.FileSelector(root, allow_not_found=True)):
        raise FileExistsError(f"{out_dir} is not empty; pass mode='overwrite' to replace files in it")
    system.create_dir(root, recursive=True)


def write_files(texts: DataFrame, out_dir: str, mode: str = "errorifexists") -> None:
    """Write each row's ``text`` as ``<out_dir>/<file>``.

    ``mode='overwrite'`` writes into a folder that holds files already and replaces those of the
    same name.  A task that runs again writes the same files again.
    """
    _folder(out_dir, mode)
    texts.select("file", "text").foreachPartition(lambda rows: _write(rows, out_dir))


def _parts(batches):
    task, number = TaskContext.get().partitionId(), 0
    name, held, size = None, "", 0
    pieces: list[str] = []

    def part() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"file": [name], "task": pa.array([task], pa.int32()),
                                           "part": pa.array([number], pa.int32()), "text": ["".join(pieces)]})

    for batch in batches:
        for file, text in zip(batch["file"].to_pylist(), batch["text"].to_pylist()):
            if pieces and (file != name or size > PART):
                yield part()
                number, pieces, size = number + 1, [], 0
            pieces.append(joined(held if pieces else "", text))
            name, held, size = file, text[-1:], size + len(text)
    if pieces:
        yield part()


def write_lines(lines: DataFrame, order: list[str], out_dir: str, mode: str = "errorifexists") -> None:
    """Write files line by line, however large one of them is.

    ``lines`` holds ``file``, ``text`` and the ``order`` columns, by which a file's lines stand.
    Lines are dealt out in that order, so many tasks put together the parts of a large file;
    one task then appends finished parts.
    """
    _folder(out_dir, mode)
    n = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = lines.repartitionByRange(n, "file", *order).sortWithinPartitions("file", *order).select("file", "text")
    parts = dealt.mapInArrow(_parts, "file string, task int, part int, text string")
    parts.repartition(n, "file").sortWithinPartitions("file", "task", "part").foreachPartition(lambda rows: _write(rows, out_dir))


ship_by_value(__name__)
