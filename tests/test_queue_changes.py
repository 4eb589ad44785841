"""Changes between two ranked queues, sorted insertion and the shortage of permits."""

from tessera.plans import changes

QUEUE = "sheet string, position long, seq long, priority int, request_id long"


def test_every_kind_of_change(spark):
    used = [("A", 1, 1, 5, 1), ("A", 2, 2, 3, 1), ("A", 3, 3, None, 2), ("A", 4, 4, 4, 3), ("A", 5, 5, 4, 4), ("A", 6, 6, 2, 5), ("A", 7, 7, 2, None), ("B", 1, 8, 1, 6)]
    fresh = [("A", 1, 9, 5, 1), ("A", 2, 8, 23, 2), ("A", 3, 7, 3, 3), ("A", 4, 6, 9, 4), ("A", 5, 5, 1, 6), ("A", 6, 4, 1, None)]
    found = changes.queue_changes(spark.createDataFrame(used, QUEUE), spark.createDataFrame(fresh, QUEUE))
    assert {(r.sheet, r.request_id): tuple(r)[2:] for r in found.collect()} == {
        ("A", 1): ("same", 5, 5, 1, 1), ("A", 2): ("raised", None, 23, 3, 2), ("A", 3): ("raised", 4, 3, 4, 3),
        ("A", 4): ("lowered", 4, 9, 5, 4), ("A", 5): ("removed", 2, None, 6, None), ("A", 6): ("added", None, 1, None, 5),
        ("B", 6): ("removed", 1, None, 1, None),
    }
