"""Test spies and fault injection helpers for jobs."""

from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame

from chatterlake.scoring.scores import Scorer
from chatterlake.sources.table import Table


class RecordingScorer:
    """A scorer wrapper that records every input text."""

    def __init__(self, scorer: Scorer):
        self._scorer = scorer
        self.texts: list[str] = []

    def __call__(self, comments: DataFrame) -> DataFrame:
        self.texts += sorted(row.comment_text for row in comments.collect())
        return self._scorer(comments)


def fail_after_first_write(table_name: str, job: Callable[[], object]) -> None:
    """Run `job` and make it fail right after its first write to the named table."""

    def inject_failure(write: Callable) -> Callable:
        def write_then_fail(table: Table, *args, **kwargs):
            result = write(table, *args, **kwargs)
            if table.location.endswith(f"/{table_name}"):
                raise RuntimeError("stopped by the test")
            return result

        return write_then_fail

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        for name in ("replace", "upsert", "insert_missing"):
            patch.setattr(Table, name, inject_failure(getattr(Table, name)))
        job()
