"""Split a task's record stream into part files of bounded size."""

from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import TypeVar

Item = TypeVar("Item")


def chunk_by_size(
    sized_items: Iterable[tuple[int, Item]], part_size: int
) -> Iterator[Iterator[Item]]:
    """Yield consecutive chunks of items, closing each once it reaches or exceeds `part_size`."""

    def assign_part_ids() -> Iterator[tuple[int, Item]]:
        part_id, current_size = 0, 0
        for size, item in sized_items:
            yield part_id, item
            current_size += size
            if current_size >= part_size:
                part_id, current_size = part_id + 1, 0

    for _, part in groupby(assign_part_ids(), lambda entry: entry[0]):
        yield (item for _, item in part)
