"""Tasks that die halfway and are run again leave no trace in the results."""

from itertools import islice

import pytest
from pyspark import TaskContext

from quayside.llm import queries
from tests.support.compare import values

JOBS = [
    queries.stored_token_ids,
    queries.archived_pages,
    queries.near_duplicate_documents,
    queries.document_pieces,
    queries.nearest_embeddings,
    queries.repeated_passages,
    queries.packed_pieces,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_results_are_the_same_if_every_mapping_task_fails_once(
    spark, data_dir, tmp_path, monkeypatch, job
):
    folder = str(data_dir / "sf0.001")
    undisturbed = job(spark, folder)
    expected = values(undisturbed)
    map_in_arrow = type(undisturbed).mapInArrow

    def map_and_fail_once(rows, function, schema):
        def attempt(batches):
            task = TaskContext.get()
            results = function(batches)
            # By now, a task that writes files has left one behind, whole or in part.
            yield from islice(results, 1)
            if task.attemptNumber() == 0:
                (tmp_path / f"failed-{task.taskAttemptId()}").touch()
                raise OSError("a failure that is made up for the test")
            yield from results

        return map_in_arrow(rows, attempt, schema)

    monkeypatch.setattr(type(undisturbed), "mapInArrow", map_and_fail_once)
    assert expected and values(job(spark, folder)) == expected
    assert any(tmp_path.glob("failed-*"))
