"""Partition sizing from the input size."""

from marquee.session import PARTITION_BYTES, scan_split_bytes, shuffle_partitions_for


def test_shuffle_partitions_grow_with_input_within_bounds():
    assert shuffle_partitions_for(10 ** 6) == 200
    assert shuffle_partitions_for(10 ** 12) == 3726
    assert shuffle_partitions_for(100 * 10 ** 12) == 100_000
    sizes = [shuffle_partitions_for(10 ** e) for e in range(6, 16)]
    assert sizes == sorted(sizes)


def test_scan_splits_widen_past_a_terabyte():
    assert scan_split_bytes(10 ** 9) == PARTITION_BYTES
    assert scan_split_bytes(100 * 10 ** 12) == 4 * PARTITION_BYTES
