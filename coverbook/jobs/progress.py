"""Progress markers that let a job writing several tables resume after a failure."""

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame

from coverbook import schema
from coverbook.sources import files
from coverbook.sources.book import Book

_RUNS, _FINISHED = "_runs", "finished"


class ResumableRun:
    """Resume the last run in ``output_dir`` if incomplete with the same inputs, or start over."""

    def __init__(self, book: Book, output_dir: str, settings: str) -> None:
        self._spark = book.spark
        self._output_dir = output_dir
        fingerprints = [
            files.fingerprint(book.spark, book.path(table))
            for table in schema.CORE_TABLES
        ]
        signature = hashlib.sha256(
            "\n".join([settings, *fingerprints]).encode()
        ).hexdigest()[:16]
        runs_dir = files.join(output_dir, _RUNS)
        run_id = max(files.list_names(book.spark, runs_dir), default="0")
        is_finished = files.exists(book.spark, files.join(runs_dir, run_id, _FINISHED))
        if is_finished or not run_id.endswith(signature):
            run_id = f"{int(run_id.partition('-')[0]) + 1:08d}-{signature}"
        self._markers = files.join(runs_dir, run_id)
        files.make_folder(book.spark, self._markers)

    def table(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Write or overwrite a table unless this run already wrote it. Return the stored table."""
        marker = files.join(self._markers, name)
        path = files.join(self._output_dir, name)
        if files.exists(self._spark, marker) and files.is_complete(self._spark, path):
            return files.read_table(self._spark, self._output_dir, name)
        stored_df = files.write_table(build(), self._output_dir, name)
        files.touch(self._spark, marker)
        return stored_df

    def finish(self) -> None:
        """Mark the run as complete so that the next one starts from scratch."""
        files.touch(self._spark, files.join(self._markers, _FINISHED))
