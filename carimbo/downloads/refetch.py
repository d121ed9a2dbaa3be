"""Release keys for re-download when they are marked as processed but never produced a valid document."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from carimbo.downloads.key_files import KeyState, write_key_list
from carimbo.downloads.keys import check_state
from carimbo.sources.scratch import materialize


def release_unsatisfied_keys(
    state: KeyState, documents_df: DataFrame, lines_df: DataFrame, released_list: str
) -> DataFrame:
    """Move keys with no valid file or stored rows from the state to a new key list and return them with a reason.

    The list is written before the state is overwritten, so a failure between the two writes loses no keys.
    """
    key_status_df = materialize(check_state(state.read(), documents_df, lines_df))
    released_df = key_status_df.filter(~col("satisfied"))
    write_key_list(released_df.select("access_key"), released_list)
    state.replace(key_status_df.filter("satisfied").select("access_key"))
    reason = when(col("file_count") == 0, "no_file").otherwise("unusable_files")
    return released_df.select("access_key", "file_count", reason.alias("reason"))
