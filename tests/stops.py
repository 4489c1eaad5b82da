"""Fault injection helpers that interrupt a job at critical points."""

from __future__ import annotations

import shutil
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest

from orderlake.sources.zone import Zone, write_parquet
from tests.builders import list_data_files


def stop(*_: object, **__: object) -> None:
    raise InterruptedError


@contextmanager
def stopped_while_swapping(zone: Zone) -> Iterator[None]:
    """Interrupt a dynamic partition overwrite of ``zone`` and assert that the block fails.

    The failure occurs after the old partitions are deleted and before the new ones are written.
    """

    def delete_partitions_and_raise(df, path, *args, **kwargs):
        if path != zone.path or not kwargs.get("dynamic"):
            return write_parquet(df, path, *args, **kwargs)
        (staging_dir,) = Path(f"{path}.staging").iterdir()
        for partition_dir in {
            file.parent.relative_to(staging_dir)
            for file in list_data_files(str(staging_dir))
        }:
            shutil.rmtree(Path(path, partition_dir))
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            "orderlake.sources.zone.write_parquet", delete_partitions_and_raise
        )
        yield
