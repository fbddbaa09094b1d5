"""The aid-by-town report kept current without counting old aid records again.

What is kept of the records is their number per town code and kind of aid. New records add to the
report under their town's current name. When a town is renamed, its numbers so far are taken from
the old name and given to the new one. Both are signed changes of the same few groups, so the cost
of a step follows the new records and the renamed towns, not the warehouse's history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plover.session import save

GROUP = ["name", "title"]


class AidReport:
    """``report`` holds ``(name, title, count)``, equal to a full count over all records so far.

    As in that report, a town listed twice counts its records twice, towns of one name share their
    groups, and records of unknown towns don't count.
    """

    def __init__(self, towns: DataFrame):
        self.spark = towns.sparkSession
        self.names = save(towns.where("town_code is not null").groupBy("town_code", "name").agg(F.count(F.lit(1)).alias("copies")))
        self.counts = self.spark.createDataFrame([], "town_code string, title string, n bigint")
        self.report = self.spark.createDataFrame([], "name string, title string, count bigint")

    def advance(self, aid: DataFrame, renamed: DataFrame) -> DataFrame:
        """Take in new aid records after renaming towns (``town_code``, ``name``); store and return what changed.

        Changes are ``(name, title, old_count, new_count)`` for the groups whose count differs.
        """
        new_names = renamed.select("town_code", F.struct("name").alias("new")).dropDuplicates(["town_code"])
        towns = save(self.names.join(new_names, "town_code", "left").select(
            "town_code", "copies", F.col("name").alias("old_name"),
            F.when(F.col("new").isNull(), F.col("name")).otherwise(F.col("new.name")).alias("name")))
        added = save(aid.where("town_code is not null").groupBy("town_code", "title").agg(F.count(F.lit(1)).alias("n")))

        moved = self.counts.join(towns.where("not (name <=> old_name)"), "town_code")
        signed = (added.join(towns, "town_code").select(*GROUP, (F.col("n") * F.col("copies")).alias("change"))
                  .unionByName(moved.select(*GROUP, (F.col("n") * F.col("copies")).alias("change")))
                  .unionByName(moved.select(F.col("old_name").alias("name"), "title", (-F.col("n") * F.col("copies")).alias("change"))))
        both = signed.withColumn("count", F.lit(0)).unionByName(self.report.withColumn("change", F.lit(0)))
        stored = save(both.groupBy(*GROUP).agg(F.sum("count").alias("old_count"), F.sum(F.col("count") + F.col("change")).alias("new_count")))

        self.names = towns.select("town_code", "name", "copies")
        self.counts = save(self.counts.unionByName(added).groupBy("town_code", "title").agg(F.sum("n").alias("n")))
        self.report = stored.where("new_count <> 0").select(*GROUP, F.col("new_count").alias("count"))
        return stored.where("new_count <> old_count")
