"""Run parameters (`Settings`) and Spark configuration for partitioning and broadcast joins."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import SparkSession

TASK_ROWS = "spark.perivox.taskRows"
BROADCAST_BYTES = "spark.perivox.broadcastBytes"
# Coarsest level first. The column `<level>_id` holds a node's segment id at that level.
HIERARCHY = ("root", "level6", "level4", "level2")


class SettingsError(ValueError):
    """Raised when settings are inconsistent with each other or with the input tables."""


@dataclass(frozen=True)
class Settings:
    """Parameters that determine a run's results."""

    embedding_version: int = 943
    segmentation_version: int = 1078
    model_name: str = "base"
    # Folder of retrained models, made available in addition to those in the input tables.
    model_dir: str | None = None
    # Maximum distance (inclusive) at which a point contributes to a node's label.
    max_distance_nm: float = 5_000.0
    voxel_nm: tuple[float, float, float] = (8.0, 8.0, 40.0)
    embedding_width: int = 64
    # Segments per box and label in a viewer's property list and in the manual review sample.
    list_size: int = 10_000
    sample_size: int = 200
    seed: int = 42
    # The rollup levels, in viewer display order, and the sampling level, where segments are large
    # enough for manual review but still local to a box.
    levels: Sequence[str] = HIERARCHY[:3]
    sample_level: str = "level6"

    def __post_init__(self) -> None:
        if len(set(self.levels) & set(HIERARCHY)) < len(self.levels):
            raise SettingsError(
                f"levels must be different ones of {', '.join(HIERARCHY)}"
            )
        if self.sample_level not in self.levels:
            raise SettingsError(
                f"the sample level {self.sample_level} is not among the levels"
            )

    def to_json(self, exclude: Sequence[str] = ()) -> str:
        """Serialise to JSON, normalising lengths so that ints and floats give the same output."""
        values = asdict(self) | {
            "max_distance_nm": float(self.max_distance_nm),
            "voxel_nm": [float(size) for size in self.voxel_nm],
        }
        return json.dumps(
            {name: values[name] for name in values if name not in exclude}
        )

    @classmethod
    def from_json(cls, text: str) -> "Settings":
        return cls(**json.loads(text))


DEFAULTS = Settings()


def task_rows(spark: SparkSession) -> int:
    """Return the row count at which a key is considered hot and may be split across tasks."""
    return int(spark.conf.get(TASK_ROWS, "20000"))


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum in-memory size, in bytes, of a lookup table that may be broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES, str(64 << 20)))
