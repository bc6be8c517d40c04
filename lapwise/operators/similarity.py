"""An exact edit-distance join that avoids comparing all pairs of names in a group.

Each name is expanded into signatures such that any two names within the maximum distance share
at least one. The signatures act as blocking keys: only names that share one are compared.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    levenshtein,
    lit,
    overlay,
    sequence,
    substring,
    xxhash64,
)

from lapwise.operators.joins import join_group

# Deletion signatures are the most selective, but their number grows polynomially with name length.
# Names longer than this use segment signatures instead.
_SHORT_NAME_LENGTH = 48


def _repartition_distinct_names(names: DataFrame) -> DataFrame:
    """Deduplicate names across all shuffle partitions. Based on size, Spark would use too few."""
    num_partitions = int(names.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return names.repartition(num_partitions, *names.columns).distinct()


def _deletion_signatures(
    names: DataFrame, name_col: str, max_distance: int
) -> DataFrame:
    """Generate a signature for each variant of a name with up to `max_distance` deletions.

    Two names within that distance share a variant: the one with the edited characters removed.
    """
    text, delete_pos = col("_text"), col("_cut")
    variants = names.withColumns({"_text": col(name_col), "_cut": lit(1)})
    for _ in range(max_distance):
        # Deletions are applied left to right, and a position past the last character is a no-op.
        positions = sequence(delete_pos, F.length(text) + 1)
        variants = variants.withColumn("_cut", explode(positions)).withColumn(
            "_text", overlay(text, lit(""), delete_pos, 1)
        )
    return variants.select(*names.columns, xxhash64(text).alias("_signature"))


def _segment_signatures(
    names: DataFrame, name_col: str, max_distance: int, lengths: Column, shift: int
) -> DataFrame:
    """Generate signatures from a name's `max_distance + 1` segments, for each length in `lengths`.

    By the pigeonhole principle, at least one segment is unedited, and it is offset by at most
    `shift` positions.
    """
    length = col("_length")
    segment_index = col("_segment")
    start = floor(length * segment_index / (max_distance + 1))
    end = floor(length * (segment_index + 1) / (max_distance + 1))
    segment = substring(
        name_col, (start + 1 + col("_shift")).cast("int"), (end - start).cast("int")
    )
    return (
        names.withColumn("_length", explode(lengths))
        .withColumn("_segment", explode(sequence(lit(0), lit(max_distance))))
        .withColumn("_shift", explode(sequence(lit(-shift), lit(shift))))
        .select(
            *names.columns, xxhash64(length, segment_index, segment).alias("_signature")
        )
    )


def edit_distance_join(
    probes: DataFrame, candidates: DataFrame, keys: Sequence[str], max_distance: int
) -> DataFrame:
    """Return all (`probe`, `candidate`) name pairs in the same group within `max_distance` edits.

    `probes` must have the keys and `probe`; `candidates` must have the keys and `candidate`. The
    result has all of these columns plus `distance`, the Levenshtein distance.
    """
    probes = _repartition_distinct_names(probes.select(*keys, "probe"))
    candidates = join_group(
        candidates, probes.select(*keys).distinct(), keys, "left_semi"
    )
    candidates = _repartition_distinct_names(candidates.select(*keys, "candidate"))
    probe_length = F.length("probe")
    candidate_length = F.length("candidate")

    candidate_signatures = _deletion_signatures(
        candidates.where(candidate_length <= _SHORT_NAME_LENGTH),
        "candidate",
        max_distance,
    ).unionByName(
        _segment_signatures(
            candidates.where(candidate_length > _SHORT_NAME_LENGTH),
            "candidate",
            max_distance,
            lengths=array(candidate_length),
            shift=0,
        )
    )
    probe_signatures = _deletion_signatures(
        probes.where(probe_length <= _SHORT_NAME_LENGTH + max_distance),
        "probe",
        max_distance,
    ).unionByName(
        _segment_signatures(
            probes.where(probe_length > _SHORT_NAME_LENGTH - max_distance),
            "probe",
            max_distance,
            lengths=sequence(probe_length - max_distance, probe_length + max_distance),
            shift=max_distance,
        )
    )

    # Size estimates ignore the signature fan-out, so force a sort-merge join to avoid a broadcast.
    return (
        probe_signatures.join(candidate_signatures.hint("merge"), [*keys, "_signature"])
        .select(*keys, "probe", "candidate")
        .distinct()
        .withColumn("distance", levenshtein("probe", "candidate"))
        .where(col("distance") <= max_distance)
    )
