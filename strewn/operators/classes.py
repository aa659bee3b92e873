"""Class dictionary joins and the class index.

The dictionary maps exact class text to a hand-assigned id.  Matching is
exact: case and blanks matter, so ``l6`` and ``L6 `` do not match ``L6``.
The planner broadcasts the dictionary while its measured size is small, so the
large record table is then not shuffled for the lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strewn.operators.ranking import global_rank

LANDINGS_WITH_CLASS_ID_SQL = """
SELECT l.*, t.class_id FROM landings l JOIN class_types t ON l.recclass = t.type
"""

UNMATCHED_CLASSES_SQL = """
SELECT recclass, count(*)::BIGINT AS n FROM landings l
WHERE NOT EXISTS (SELECT 1 FROM class_types t WHERE t.type = l.recclass)
GROUP BY recclass
"""

LANDINGS_WITH_CLASS_INDEX_SQL = """
SELECT l.*, i.class_index FROM landings l JOIN (
  SELECT recclass, (row_number() OVER (ORDER BY recclass COLLATE "C"))::INTEGER AS class_index
  FROM (SELECT DISTINCT recclass FROM landings WHERE recclass IS NOT NULL)
) i USING (recclass)
"""

CLASS_INDEX_SQL = """
SELECT recclass, (row_number() OVER (ORDER BY recclass COLLATE "C"))::INTEGER AS class_index
FROM (SELECT DISTINCT recclass FROM landings WHERE recclass IS NOT NULL)
"""


def with_class_id(landings: DataFrame, class_types: DataFrame) -> DataFrame:
    """Inner join of records to the dictionary on ``recclass = type``.

    Rows with a null or unlisted class drop out; repeated rows stay repeated.
    """
    dim = class_types.select(F.col("type"), F.col("class_id"))
    return landings.join(dim, landings["recclass"] == dim["type"], "inner").drop("type")


def unmatched_classes(landings: DataFrame, class_types: DataFrame) -> DataFrame:
    """Class texts with no exact dictionary entry, with their row counts.

    Records are first reduced to one row per class (partial aggregation in
    every scan task), then anti-joined with the broadcast dictionary.  A null
    class matches nothing and is reported as its own row.
    """
    per_class = landings.groupBy("recclass").agg(F.count(F.lit(1)).alias("n"))
    dim = class_types.select("type")
    return per_class.join(dim, per_class["recclass"] == dim["type"], "left_anti")


def class_index(landings: DataFrame) -> DataFrame:
    """Number the distinct non-null class texts from 1 in code-point order."""
    distinct = landings.where(F.col("recclass").isNotNull()).select("recclass").distinct()
    return global_rank(distinct, "recclass", "class_index")


def with_class_index(landings: DataFrame) -> DataFrame:
    """Every record with a class, with its class's alphabetical index from 1.

    The index is built from the distinct classes; the planner broadcasts it
    while it is small and joins by a shuffle on the class beyond that.
    """
    index = class_index(landings)
    return landings.join(index, "recclass", "inner").select(*landings.columns, "class_index")
