"""Publish output to plain directories that any tool can read, replacing the contents on rerun."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Output of Spark's writers: part files, partition directories and the success marker.
_OUTPUT_GLOBS = ("part-*", "*=*", "_SUCCESS")


@contextmanager
def publishing(spark: SparkSession, root: str) -> Iterator[str]:
    """Yield a new staging directory, then publish its contents to ``root`` on success.

    Previous output stays readable until the new output is complete. It is then archived under
    ``root/_replaced``, which readers skip because of the leading underscore; other files in
    ``root`` are untouched. ``_SUCCESS`` is absent during the swap, and an interrupted run can
    simply be retried.
    """
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    run_id = uuid.uuid4().hex
    fs = hadoop_path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def move_matching(pattern: str, target_dir: str) -> None:
        for source_path in (
            status.getPath() for status in fs.globStatus(hadoop_path(pattern)) or []
        ):
            fs.mkdirs(hadoop_path(target_dir))
            if not fs.rename(
                source_path, hadoop_path(target_dir, source_path.getName())
            ):
                raise OSError(
                    f"Could not move {source_path.toString()} to {target_dir}"
                )

    staging_dir = f"{root}/_staged/{run_id}"
    yield staging_dir
    for pattern in reversed(_OUTPUT_GLOBS):
        move_matching(f"{root}/{pattern}", f"{root}/_replaced/{run_id}")
    for pattern in _OUTPUT_GLOBS:
        move_matching(f"{staging_dir}/{pattern}", root)
