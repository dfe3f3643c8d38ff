"""Read-only, two-way reconciliation of a drop folder against the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cropledger.functions.filenames import normalize_filename
from cropledger.operators.screening import screen_files
from cropledger.sources.decoders import Decoder, decode_any
from cropledger.sources.drop_folder import read_file_contents, read_drop_folder
from cropledger.sources.filesystem import FileSystem
from cropledger.sources.scratch import cut_lineage
from cropledger.sources.workbooks import decode_files, get_decode_statuses


def reconcile_folder(
    folder: str, uploads_df: DataFrame, decoder: Decoder = decode_any
) -> DataFrame:
    """Return a ``verdict`` for each file under ``folder`` and each upload whose file is missing.

    Files are identified by relative path and reported with their screening status. Files that pass
    screening are decoded and marked ``waiting`` or ``unreadable``. Uploads are identified by id.
    """
    spark = uploads_df.sparkSession
    files_df = read_drop_folder(spark, folder)
    screened_df = cut_lineage(
        screen_files(files_df, uploads_df).join(files_df.drop("modified_at"), "path")
    )
    accepted_df = read_file_contents(
        screened_df.filter("status = 'accepted'"), files_df
    )
    root = FileSystem(spark, folder).qualified(folder).rstrip("/")
    decode_status_df = get_decode_statuses(decode_files(accepted_df, decoder))
    file_status_df = screened_df.join(decode_status_df, "path", "left").selectExpr(
        "'folder' AS side",
        f"substr(path, {len(root) + 2}) AS item",
        "filename",
        "size_bytes",
        "if(status = 'accepted', if(error IS NULL, 'waiting', 'unreadable'), status) AS verdict",
    )
    missing_files_df = (
        uploads_df.withColumn("name_key", normalize_filename("filename"))
        .join(screened_df.select("name_key").distinct(), "name_key", "left_anti")
        .selectExpr(
            "'ledger' AS side",
            "upload_id AS item",
            "filename",
            "'file_gone' AS verdict",
        )
    )
    return file_status_df.unionByName(missing_files_df, allowMissingColumns=True)
