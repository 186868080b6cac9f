"""Tests for Python worker memory retention between tasks."""

import os
import platform
import re
from pathlib import Path

import numpy as np
import pytest

from studyhall.llm.runtime import map_arrow_partitions


@pytest.mark.skipif(
    platform.libc_ver()[0] != "glibc", reason="needs glibc to give back free pages"
)
def test_worker_releases_memory_after_task(spark):
    def get_rss_bytes(pid: int) -> int:
        return (
            int(
                re.search(
                    r"VmRSS:\s*(\d+) kB", Path(f"/proc/{pid}/status").read_text()
                )[1]
            )
            << 10
        )

    def allocate_memory(batches):
        list(batches)
        blocks = [np.ones(4_096) for _ in range(4_096)]
        # Keep a few blocks alive after the task, as a cache would, so the freed ones aren't at the top of the heap.
        np.surviving_blocks = blocks[63::64]
        yield [[os.getpid()], [get_rss_bytes(os.getpid())]]

    [(worker_pid, task_rss)] = map_arrow_partitions(
        spark.range(0, 1, 1, 1), allocate_memory, "worker long, busy long"
    ).collect()
    assert task_rss - get_rss_bytes(worker_pid) > 64 << 20
