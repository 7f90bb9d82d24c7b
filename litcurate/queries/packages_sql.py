"""DuckDB SQL equivalents of the `packages` queries that do not parse archives or manifests."""

from litcurate.queries.catalog_sql import ARTICLE_PATHS, package_date

_MANIFEST_NAME_PATTERN = r"""
    'oa_' || regexp_escape(grp)
    || '_xml\.([A-Za-z0-9]+\.baseline|incr)\.\d{4}-\d\d-\d\d\.filelist\.csv'"""
_PACKAGE_COLUMNS = f"""
    grp, manifest_name, coalesce(string_split(manifest_name, '.')[-4], '') AS kind,
    {package_date("manifest_name")} AS package_date"""
_ARCHIVE_COLUMNS = r"""
    regexp_replace(manifest_name, '\.filelist\.csv$', '') || '.tar.gz' AS archive_name,
    'oa_' || grp || '/xml/' || archive_name AS archive_path"""
_PACKAGE_CTES = f"""
    WITH pages AS (
        SELECT * FROM listings WHERE html IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY grp ORDER BY fetched_at DESC, listing_id DESC) = 1
    ), links AS (
        SELECT grp, unnest(regexp_extract_all(html, {_MANIFEST_NAME_PATTERN})) AS manifest_name FROM pages
    ), published AS (
        SELECT DISTINCT {_PACKAGE_COLUMNS}, {_ARCHIVE_COLUMNS} FROM links WHERE package_date IS NOT NULL
    ), files AS (
        SELECT regexp_extract(file_path, '^/mirror/oa_([^/]+)/xml/([^/]+)$', 1) AS grp,
            string_split(file_path, '/')[-1] AS manifest_name
        FROM mirror_files
    ), landed AS (
        SELECT {_PACKAGE_COLUMNS} FROM files
        WHERE grp <> '' AND regexp_full_match(manifest_name, {_MANIFEST_NAME_PATTERN})
            AND package_date IS NOT NULL
    ), missing AS (
        SELECT * FROM published ANTI JOIN landed USING (grp, manifest_name)
    )"""
_SELECT_PACKAGE_KEYS = f"{_PACKAGE_CTES} SELECT grp, manifest_name, package_date"

PUBLISHED_PACKAGES = f"{_PACKAGE_CTES} SELECT * FROM published"
LANDED_PACKAGES = f"{_PACKAGE_CTES} SELECT * FROM landed"
PUBLISHED_BASELINES = f"{_SELECT_PACKAGE_KEYS} FROM published WHERE kind = 'baseline'"
PUBLISHED_INCREMENTS = f"{_SELECT_PACKAGE_KEYS} FROM published WHERE kind = 'incr'"
MISSING_BASELINES = f"{_SELECT_PACKAGE_KEYS} FROM missing WHERE kind = 'baseline'"
MISSING_INCREMENTS = f"{_SELECT_PACKAGE_KEYS} FROM missing WHERE kind = 'incr'"
PACKAGE_FIELDS = f"SELECT {_PACKAGE_COLUMNS}, {_ARCHIVE_COLUMNS} FROM packages"

SYNC_PLAN = f"""{_PACKAGE_CTES}
    SELECT grp, manifest_name, kind, package_date,
        grp IN (SELECT grp FROM missing WHERE kind = 'baseline') AS wipe,
        (row_number() OVER (
            PARTITION BY grp
            ORDER BY CASE WHEN kind = 'incr' THEN package_date END NULLS FIRST, manifest_name
        ))::INT AS step
    FROM published
    WHERE grp IN (SELECT grp FROM missing WHERE kind = 'baseline')
        OR manifest_name IN (SELECT manifest_name FROM missing)"""

MIRROR_PROBLEMS = f"""
    WITH listed AS (
        SELECT article_path AS file_path, count(*) AS n_listed
        FROM ({ARTICLE_PATHS}) WHERE article_path IS NOT NULL GROUP BY article_path
    )
    SELECT file_path,
        CASE WHEN modified_at IS NULL THEN 'missing'
            WHEN n_listed > 0 AND coalesce(octet_length(content), 0) = 0 THEN 'empty'
            WHEN n_listed IS NULL AND ends_with(file_path, '.xml') THEN 'orphan'
        END AS problem,
        coalesce(n_listed, 0) AS n_lines
    FROM listed FULL JOIN mirror_files USING (file_path) WHERE problem IS NOT NULL"""

UNPACK_SCHEDULE = """
    SELECT manifest_name, size_bytes,
        least(
            (sum(size_bytes) OVER (ORDER BY size_bytes DESC, manifest_name) - size_bytes)
                // greatest((sum(size_bytes) OVER () + 15) // 16, 1),
            15
        )::INT AS task
    FROM (SELECT *, coalesce(octet_length(archive_bytes), 0) AS size_bytes FROM packages)"""
