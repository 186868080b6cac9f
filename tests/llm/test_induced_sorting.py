"""Tests for the disk-backed priority queue and suffix sorting against in-memory reference implementations."""

import heapq
import multiprocessing
import re
import tracemalloc
from concurrent.futures import ProcessPoolExecutor
from itertools import count, pairwise
from os.path import commonprefix
from pathlib import Path
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from studyhall.llm.disk_arrays import DiskArray
from studyhall.llm.induced_sorting import sort_suffixes
from studyhall.llm.spilling import SpillQueue, Workspace

ALL_ON_DISK, ALL_IN_MEMORY = 64, 1 << 28


@pytest.mark.parametrize("memory", [ALL_ON_DISK, 1 << 18, ALL_IN_MEMORY])
@pytest.mark.parametrize("priorities", [5, 2**31])
def test_queue_pops_by_priority_then_insertion_order(memory, priorities):
    rng = np.random.default_rng(1)
    queue = SpillQueue(Workspace(memory))
    heap = []
    payloads = count()
    for step in count():
        if step < 400:
            items = [
                (int(priority), next(payloads))
                for priority in rng.integers(priorities, size=step % 23)
            ]
            queue.push(*np.array(items, np.int64).reshape(-1, 2).T)
            for item in items:
                heapq.heappush(heap, item)
        assert len(queue) == len(heap)
        if heap:
            head = list(zip(*queue.peek(int(rng.integers(1, 12)))))
            queue.pop(len(head))
            assert head == [heapq.heappop(heap) for _ in head]
        elif step >= 400:
            break


@pytest.mark.parametrize("memory", [ALL_ON_DISK, 1 << 16, ALL_IN_MEMORY])
def test_gather_and_scatter_match_numpy_indexing(memory):
    rng = np.random.default_rng(3)
    workspace = Workspace(memory)
    write_indices = rng.permutation(3000)
    values = rng.integers(2**40, size=3000)
    read_indices = rng.integers(3000, size=999)
    out_of_bounds = rng.integers(-3000, 6000, size=999)
    updates = (
        (write_indices[block], values[block]) for block in workspace.blocks(0, 3000)
    )
    stored = workspace.scatter(workspace.zeros(3000, np.int64), updates)
    expected = values[write_indices.argsort()]
    assert isinstance(stored, DiskArray) == (
        memory != ALL_IN_MEMORY
    ) and np.array_equal(stored[:], expected)
    gathered = workspace.gather(
        stored, (read_indices[block] for block in workspace.blocks(0, 999)), stored.take
    )
    for block, actual in zip(workspace.blocks(0, 999), gathered, strict=True):
        assert np.array_equal(actual, expected[read_indices[block]])
    for mode in ("wrap", "clip"):
        assert np.array_equal(
            stored.take(out_of_bounds, mode=mode),
            expected.take(out_of_bounds, mode=mode),
        )


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.lists(st.integers(1, 4), max_size=12), st.integers(1, 9)),
        max_size=6,
    ),
    st.sampled_from([ALL_ON_DISK, ALL_IN_MEMORY]),
)
def test_suffix_and_lcp_arrays_match_naive_sort(patterns, memory):
    text = [symbol for pattern, repeats in patterns for symbol in pattern * repeats] + [
        0
    ]
    suffix_array, lcp = sort_suffixes(np.array(text, np.uint16), 5, Workspace(memory))
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    assert suffix_array[:].tolist() == expected
    assert lcp[:].tolist() == [
        0,
        *(len(commonprefix([text[a:], text[b:]])) for a, b in pairwise(expected)),
    ]


def test_suffix_sort_peak_memory_is_below_input_size():
    workspace = Workspace(4 << 20)
    half = np.random.default_rng(2).integers(1, 20, 600_000)
    text = workspace.zeros(2 * len(half) + 1, np.int32)
    text[:-1] = np.tile(half, 2)
    tracemalloc.start()
    suffix_array, lcp = sort_suffixes(text, 20, workspace)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < text.nbytes
    in_memory = sort_suffixes(text, 20, Workspace(ALL_IN_MEMORY))
    assert np.array_equal(suffix_array[:], in_memory[0]) and np.array_equal(
        lcp[:], in_memory[1]
    )
    assert lcp[:].max() == len(half)


def test_symbols_cached_in_tuples_limit_random_reads(monkeypatch):
    workspace = Workspace(1 << 20)
    read_counter = count()
    original_getitem = DiskArray.__getitem__
    text = workspace.zeros(100_001, np.uint16)
    text[:-1] = np.random.default_rng(4).integers(2, 60, 100_000)

    def getitem_spy(array, index):
        if array is text:
            next(read_counter)
        return original_getitem(array, index)

    monkeypatch.setattr(DiskArray, "__getitem__", getitem_spy)
    sort_suffixes(text, 258, workspace)
    assert 0 < next(read_counter) < len(text) / 25


def resident_bytes(field: str) -> int:
    return (
        int(
            re.search(rf"{field}:\s*(\d+) kB", Path("/proc/self/status").read_text())[1]
        )
        << 10
    )


def sort_measured(memory: int, length: int) -> tuple[int, int, int]:
    """Suffix-sort a text of two identical halves; return peak RSS growth and the suffix and LCP array checksums."""
    workspace = Workspace(memory)
    # Warm up first so that loading NumPy's code is excluded from the measurement.
    sort_suffixes(
        np.append(np.tile(np.random.default_rng(5).integers(1, 4, 500), 2), 0),
        4,
        Workspace(1 << 15),
    )
    text = workspace.zeros(length + 1, np.int32)
    baseline_rss = resident_bytes("VmRSS")
    for start in range(0, length, 4096):
        text[start : start + 4096] = np.random.default_rng(
            start % (length // 2)
        ).integers(1, 4, 4096)
    suffix_array, lcp = sort_suffixes(text, 4, workspace)
    return resident_bytes("VmHWM") - baseline_rss, crc32(suffix_array[:]), crc32(lcp[:])


@pytest.mark.skipif(
    not Path("/proc/self/status").exists(),
    reason="needs Linux to measure resident memory",
)
def test_rss_growth_stays_within_budget_for_data_ten_times_larger():
    memory, length = 1 << 20, 7 << 17
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        on_disk_future = pool.submit(sort_measured, memory, length)
        _, *expected = sort_measured(ALL_IN_MEMORY, length)
        rss_growth, *checksums = on_disk_future.result()
    assert checksums == expected and rss_growth <= memory <= 3 * 4 * length / 10
