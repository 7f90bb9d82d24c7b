"""Column expressions for parsing and building package names and paths.

A package consists of a manifest and an archive in its group's directory:

    oa_GRP/xml/oa_GRP_xml.BLOCK.baseline.DATE.filelist.csv     part of a baseline snapshot
    oa_GRP/xml/oa_GRP_xml.incr.DATE.filelist.csv               daily incremental update

The archive has the same name with `tar.gz` in place of `filelist.csv`.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from litcurate.functions.text import remove_suffix

MIRROR_ROOT = "/mirror"
MANIFEST_SUFFIX = ".filelist.csv"
ARCHIVE_SUFFIX = ".tar.gz"
BASELINE = "baseline"
INCREMENT = "incr"

_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
# Matches the part of a manifest name after the group.
_MANIFEST_TAIL_PATTERN = (
    rf"_xml\.(?:[A-Za-z0-9]++\.baseline|incr)\.{_DATE}\.filelist\.csv"
)


def package_date(manifest: Column) -> Column:
    """Parse the date from a manifest name or path. Null if it is not a valid calendar date."""
    date_str = F.split_part(manifest, F.lit("."), F.lit(-3))
    return F.when(date_str.rlike(rf"\A(?!0000){_DATE}\z"), date_str.try_cast("date"))


def package_kind(manifest_name: Column) -> Column:
    """Extract the package kind, 'baseline' or 'incr', from a well-formed manifest name."""
    return F.split_part(manifest_name, F.lit("."), F.lit(-4))


def is_incremental(manifest: Column) -> Column:
    """Return whether a manifest name or path denotes a daily incremental update."""
    return manifest.contains(f".{INCREMENT}.")


def archive_name(manifest_name: Column) -> Column:
    """Return the archive name that corresponds to a manifest name."""
    return F.concat(
        remove_suffix(manifest_name, MANIFEST_SUFFIX), F.lit(ARCHIVE_SUFFIX)
    )


def group_path(group: Column, file_name: Column) -> Column:
    """Build the path of a group's file, relative to the server or mirror root."""
    return F.concat(F.lit("oa_"), group, F.lit("/xml/"), file_name)


def mirror_path(group: Column, file_name: Column, root: str = MIRROR_ROOT) -> Column:
    """Build the path of a group's file in the mirror."""
    return F.concat(F.lit(f"{root}/"), group_path(group, file_name))


def path_group(file_path: Column, root: str = MIRROR_ROOT) -> Column:
    """Extract the group from a mirror path. Null if the path is not under a group directory."""
    pattern = rf"(?s)\A{re.escape(root)}/oa_(.*?)/xml/"
    return F.get(F.regexp_extract_all(file_path, F.lit(pattern), 1), 0)


def is_mirrored_manifest(file_path: Column, root: str = MIRROR_ROOT) -> Column:
    """Return whether a path points to a manifest directly inside its own group's directory."""
    pattern = rf"\A{re.escape(root)}/oa_([^/]+)/xml/oa_\1{_MANIFEST_TAIL_PATTERN}\z"
    return file_path.endswith(MANIFEST_SUFFIX) & file_path.rlike(pattern)


def extract_manifest_names(page: Column, group: Column) -> Column:
    """Extract a group's distinct manifest names from anywhere in a page."""
    escaped_group = F.regexp_replace(group, r"\p{Punct}", r"\\$0")
    pattern = F.concat(F.lit("oa_"), escaped_group, F.lit(_MANIFEST_TAIL_PATTERN))
    return F.array_distinct(F.regexp_extract_all(page, pattern, 0))


def article_path(manifest_path: Column, article_file: Column) -> Column:
    """Build a manifest entry's full-text path, under the first `xml/` in the manifest's path."""
    return F.concat(
        F.substring_index(manifest_path, "xml/", 1), F.lit("xml/"), article_file
    )


def safe_folder_name(name: Column) -> Column:
    """Build a unique, portable directory name for any group or package name, including null."""
    sanitized_prefix = F.regexp_replace(F.left(name, F.lit(60)), "[^A-Za-z0-9]", "_")
    return F.coalesce(
        F.concat(sanitized_prefix, F.lit("-"), F.md5(name)), F.lit("no-name")
    )
