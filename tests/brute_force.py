"""Plain Python, row-by-row reference implementations for results that SQL cannot express.

The public functions take a folder of input tables and return the expected rows as tuples.
"""

import csv
import gzip
import hashlib
import io
import math
import re
import tarfile
import zlib
from collections import Counter, defaultdict
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from xml.etree import ElementTree

from litcurate.queries import catalog_sql, packages_sql, search_sql, terms_sql
from tests.support import sql_rows, read_table_rows

HEADINGS = (
    "Article File",
    "Article Citation",
    "AccessionID",
    "PMID",
    "License",
    "Retracted",
)


def returns(*columns):
    """Attach the expected output schema (column names and types) to a reference function."""

    def decorator(function):
        function.columns = ", ".join(columns)
        return function

    return decorator


def _parse_int(text):
    return int(text) if re.fullmatch("[0-9]{1,18}", text or "") else None


def _size_and_sha256(content):
    return (
        (None, None)
        if content is None
        else (len(content), hashlib.sha256(content).hexdigest())
    )


def _members(archive):
    """Return (name, content) for each regular file, or None if the archive is corrupt."""
    try:
        tar_bytes = gzip.decompress(archive or b"")
        with tarfile.open(fileobj=io.BytesIO(tar_bytes), mode="r:") as tar:
            files = [(m.name, tar.extractfile(m).read()) for m in tar if m.isreg()]
            return None if any(tar_bytes[tar.offset : tar.offset + 512]) else files
    except (OSError, EOFError, zlib.error, tarfile.TarError):
        return None


def _parse_header_and_records(content):
    """Parse a manifest into CSV rows, header first. Return None if it cannot be parsed."""
    try:
        text = io.StringIO(content.decode("utf-8-sig"), newline="")
        return list(filter(None, csv.reader(text, strict=True))) or [[]]
    except (AttributeError, UnicodeDecodeError, csv.Error):
        return None


def _record_to_dict(header, record):
    return {
        name: dict(enumerate(record)).get(header.index(name)) or None for name in header
    }


def parse_manifest_records(content):
    """Return each record's values in HEADINGS order, or None if the manifest cannot be parsed."""
    if not (parsed := _parse_header_and_records(content)):
        return None
    lines = [
        list(map(_record_to_dict(parsed[0], record).get, HEADINGS))
        for record in parsed[1:]
    ]
    return [(*line[:3], _parse_int(line[3]), *line[4:]) for line in lines]


@returns(
    "manifest_name string, member_no int, grp string, article_file string, size_bytes bigint",
    "sha256 string",
)
def members(folder):
    return [
        (
            package.manifest_name,
            member_no,
            package.grp,
            name,
            *_size_and_sha256(content),
        )
        for package in read_table_rows(folder, "packages")
        for member_no, (name, content) in enumerate(
            _members(package.archive_bytes) or [], 1
        )
    ]


@returns(
    "grp string, article_file string, manifest_name string, size_bytes bigint, sha256 string",
    "n_versions bigint",
)
def latest_members(folder):
    versions = defaultdict(list)
    for name, _, grp, file, *digest in sorted(
        members(folder), key=lambda m: (".incr." in m[0], m)
    ):
        versions[grp, file].append((name, *digest))
    return [(*key, *history[-1], len(history)) for key, history in versions.items()]


@returns(
    "manifest_name string, line_no bigint, article_file string, citation string",
    "accession_id string, pmid bigint, license string, retracted string",
)
def manifest_lines(folder):
    return [
        (package.manifest_name, line_no, *line)
        for package in read_table_rows(folder, "packages")
        for line_no, line in enumerate(
            parse_manifest_records(package.manifest_bytes) or [], 1
        )
    ]


@returns(
    "manifest_name string, status string, n_listed bigint, n_members bigint, n_missing bigint",
    "n_unlisted bigint",
)
def package_audit(folder):
    for package in read_table_rows(folder, "packages"):
        lines, files = parse_manifest_records(package.manifest_bytes), _members(
            package.archive_bytes
        )
        listed = {line[0] for line in lines or []} - {None}
        actual = {name for name, _ in files or []}
        counts = (
            None if lines is None else len(listed),
            None if files is None else len(actual),
        )
        if None in counts:
            status = "bad_archive" if files is None else "bad_manifest"
            yield package.manifest_name, status, *counts, None, None
        else:
            status = "ok" if listed == actual else "mismatch"
            yield package.manifest_name, status, *counts, len(listed - actual), len(
                actual - listed
            )


def _simulate_sync(folder):
    """Return the synced mirror as {path: (writer, content)}, wiped dirs and landed manifests."""
    files = {
        file.file_path: (None, file.content)
        for file in read_table_rows(folder, "mirror_files")
    }
    packages = {
        package.manifest_name: package
        for package in read_table_rows(folder, "packages")
    }
    wiped_dirs, landed, blocked_groups = [], {}, set()
    plan = sorted(sql_rows(folder, packages_sql.SYNC_PLAN), key=lambda row: row[-1])
    for grp, name, _, _, wipe, step in plan:
        group_dir = f"/mirror/oa_{grp}/xml/"
        if wipe and step == 1:
            wiped_dirs.append(group_dir)
            files = {
                path: file
                for path, file in files.items()
                if not path.startswith(group_dir)
            }
        package = packages.get(name)
        extracted = package and _members(package.archive_bytes)
        if grp in blocked_groups or extracted is None or package.manifest_bytes is None:
            blocked_groups.add(grp)
            continue
        for member, content in [*extracted, (name, package.manifest_bytes)]:
            files[group_dir + member] = name, content
        landed[group_dir + name] = package.manifest_bytes
    return files, tuple(wiped_dirs), landed


@returns("file_path string, written_by string, size_bytes bigint, sha256 string")
def synced_files(folder):
    return [
        (path, writer, *_size_and_sha256(content))
        for path, (writer, content) in _simulate_sync(folder)[0].items()
    ]


def sync_outcomes(folder):
    landed = {path.rpartition("/")[2] for path in _simulate_sync(folder)[2]}
    manifests = {
        row.manifest_name: row.manifest_bytes
        for row in read_table_rows(folder, "packages")
    }
    plan = sql_rows(folder, packages_sql.SYNC_PLAN)
    n_landed = Counter(grp for grp, name, *_ in plan if name in landed)
    for grp, name, *_, step in plan:
        if step != n_landed[grp] + 1:
            yield grp, name, step, "landed" if name in landed else "held_back"
        elif name not in manifests:
            yield grp, name, step, "not_fetched"
        else:
            yield grp, name, step, (
                "no_manifest" if manifests[name] is None else "bad_archive"
            )


def rebuilt_files(folder):
    files, wiped_dirs, _ = _simulate_sync(folder)
    return [
        (path.split("/")[2].removeprefix("oa_"), path, writer)
        for path, (writer, _) in files.items()
        if path.startswith(wiped_dirs)
    ]


@returns("file_path string, change string, old_sha256 string, new_sha256 string")
def sync_changes(folder):
    before = {
        file.file_path: _size_and_sha256(file.content)[1]
        for file in read_table_rows(folder, "mirror_files")
    }
    after = {path: digest for path, _, _, digest in synced_files(folder)}
    for path in {
        path for path, _ in before.items() ^ after.items() if path.endswith(".xml")
    }:
        change = (
            "added"
            if path not in before
            else "removed" if path not in after else "changed"
        )
        yield path, change, before.get(path), after.get(path)


@returns(
    "grp string, n_baselines bigint, n_folders bigint, n_missing_baselines bigint",
    "n_missing_increments bigint, first_missing_date date, complete boolean",
)
def sync_report(folder):
    files = _simulate_sync(folder)[0]
    mirror = [(path, None, None) for path in files]
    landed = sql_rows(folder, packages_sql.LANDED_PACKAGES, mirror_files=mirror)
    published = [row[:4] for row in sql_rows(folder, packages_sql.PUBLISHED_PACKAGES)]
    for grp in {listing.grp for listing in read_table_rows(folder, "listings")}:
        prefix = f"/mirror/oa_{grp}/xml/"
        articles = [
            p.removeprefix(prefix)
            for p in files
            if p.startswith(prefix) and p.endswith(".xml")
        ]
        available = {package for package in published if package[0] == grp}
        missing = available - set(landed)
        missing_by_kind = Counter(package[2] for package in missing)
        yield (
            grp,
            sum(package[0] == grp and package[2] == "baseline" for package in landed),
            len({path.split("/")[0] for path in articles if "/" in path}),
            missing_by_kind["baseline"],
            missing_by_kind["incr"],
            min((package[3] for package in missing), default=None),
            bool(available) and not missing,
        )


def _article_path(manifest_path, file):
    return None if file is None else f"{manifest_path.split('xml/')[0]}xml/{file}"


@returns(
    "pmid bigint, manifest_path string, line_no bigint, license string, article_path string"
)
def refreshed_catalog(folder):
    _, wiped_dirs, landed = _simulate_sync(folder)
    return _catalog(
        folder, landed, lambda path: path in landed or not path.startswith(wiped_dirs)
    )


def _get_latest_lines(folder, manifests, is_active):
    """Return the latest manifest line for each PMID, among paths that satisfy `is_active`.

    Lines come from `manifests` ({path: content}) and, for all other paths, from manifest_rows.
    """
    lines = [
        (
            row.manifest_path,
            row.line_no,
            row.article_file,
            row.pmid,
            row.license,
            row.retracted,
        )
        for row in read_table_rows(folder, "manifest_rows")
        if row.manifest_path not in manifests
    ] + [
        (path, line_no, line[0], *line[3:])
        for path, content in manifests.items()
        for line_no, line in enumerate(parse_manifest_records(content) or [], 1)
    ]
    sorted_lines = sorted(lines, key=lambda line: (".incr." in line[0], line[:2]))
    return {line[3]: line for line in sorted_lines if is_active(line[0])}


def _catalog(folder, manifests, is_active):
    latest_lines = _get_latest_lines(folder, manifests, is_active)
    return [
        (pmid, path, line_no, licence, _article_path(path, file))
        for path, line_no, file, pmid, licence, retracted in latest_lines.values()
        if retracted == "no"
    ]


def _parse_manifest_path(path):
    """Return (group, is_baseline, date) for a manifest path, or None for any other path."""
    name = r"oa_\1_xml\.([A-Za-z0-9]+\.baseline|incr)\.([0-9]{4}-[0-9]{2}-[0-9]{2})\.filelist\.csv"
    match = re.fullmatch(f"/mirror/oa_([^/]+)/xml/{name}", path)
    try:
        return match and (match[1], match[2] != "incr", date.fromisoformat(match[3]))
    except ValueError:
        return None


def _get_streamed_manifests(folder):
    """Return the accepted manifests as {path: content} and a predicate for non-withdrawn paths."""
    accepted = {
        f"/mirror/oa_{package.grp}/xml/{package.manifest_name}": package.manifest_bytes
        for package in read_table_rows(folder, "packages")
        if parse_manifest_records(package.manifest_bytes) is not None
    }
    paths = {
        *accepted,
        *(row.manifest_path for row in read_table_rows(folder, "manifest_rows")),
    }
    packages = {
        path: _parse_manifest_path(path) for path in paths if _parse_manifest_path(path)
    }
    baselines = _group_by_key(
        (grp, day) for grp, is_baseline, day in packages.values() if is_baseline
    )
    withdrawn = {
        p
        for p, (grp, _, day) in packages.items()
        if any(day < b for b in baselines[grp])
    }
    return accepted, lambda path: path not in withdrawn


@returns(
    "pmid bigint, manifest_path string, line_no bigint, license string, article_path string"
)
def followed_catalog(folder):
    return _catalog(folder, *_get_streamed_manifests(folder))


@returns(
    "pmid bigint, effect string, old_manifest_path string, new_manifest_path string"
)
def withdrawals(folder):
    accepted, is_active = _get_streamed_manifests(folder)
    after = _get_latest_lines(folder, accepted, is_active)
    for pmid, (path, *_, retracted) in _get_latest_lines(
        folder, {}, lambda _: True
    ).items():
        if pmid is None or is_active(path) and path not in accepted:
            continue
        new_path, *_, new_retracted = after.get(pmid, (None, None))
        if new_retracted == "no":
            yield pmid, "replaced" if retracted == "no" else "restored", path, new_path
        elif retracted == "no":
            yield pmid, "withheld" if pmid in after else "dropped", path, new_path


@returns(
    "hit_file string, n_dropped bigint, n_withheld bigint, n_replaced bigint, n_restored bigint"
)
def withdrawals_by_search(folder):
    effects = {pmid: effect for pmid, effect, *_ in withdrawals(folder)}
    pairs = {(row.hit_file, row.pmid) for row in read_table_rows(folder, "hit_rows")}
    for file, pmids in _group_by_key(
        pair for pair in pairs if pair[1] in effects
    ).items():
        file_effects = [effects[pmid] for pmid in pmids]
        yield file, *map(
            file_effects.count, ("dropped", "withheld", "replaced", "restored")
        )


@returns("file_path string, status string, size_bytes bigint, sha256 string")
def synced_tree(folder):
    def is_valid_path(path):
        first, *parts = path.encode().split(b"/")
        checks = (
            0 < len(p) < 256 and b"\0" not in p and p not in (b".", b"..")
            for p in parts
        )
        return parts and not first and len(path.encode()) <= 1000 and all(checks)

    files = _simulate_sync(folder)[0]
    valid_paths = set(filter(is_valid_path, files))
    parent_dirs = {
        path[:i] for path in valid_paths for i, char in enumerate(path) if char == "/"
    }
    for path, (_, content) in files.items():
        if path in valid_paths and path not in parent_dirs:
            yield path, "present", *_size_and_sha256(content or b"")
        else:
            yield path, "refused", None, None


def waiting_packages(folder):
    return [(*row[:2], row[3]) for row in sync_outcomes(folder) if row[3] != "landed"]


@returns(
    "pmid bigint, article_path string, status string, size_bytes bigint, sha256 string"
)
def recent_exports(folder):
    subquery = f"SELECT {catalog_sql.package_date('manifest_path')} AS day, * FROM manifest_rows"
    exports = [row for row in merged_and_exported(folder) if row[4]]
    statement = f"SELECT manifest_path FROM ({subquery}) WHERE day >= '2025-01-01'"
    recent = set(
        sql_rows(folder, statement, manifest_rows=[row[2:3] for row in exports])
    )
    return [(row[0], *row[4:]) for row in exports if row[2:3] in recent]


def _group_by_key(pairs):
    groups = defaultdict(set)
    for key, value in pairs:
        groups[key].add(value)
    return groups


def _join_hits_to_catalog(catalog, hits):
    terms_by_pmid = _group_by_key((hit[1], hit[0]) for hit in hits)
    return [
        (pmid, "|".join(sorted(terms)), *catalog.get(pmid, [None] * 3))
        for pmid, terms in terms_by_pmid.items()
    ]


@returns(
    "pmid bigint, queries string, manifest_path string, license string, article_path string"
)
def curated(folder):
    catalog = {
        pmid: (path, *rest) for pmid, path, _, *rest in refreshed_catalog(folder)
    }
    return _join_hits_to_catalog(catalog, sql_rows(folder, search_sql.PRUNED_HITS))


@returns(
    "pmid bigint, change string, old_queries string, new_queries string, old_license string",
    "new_license string, old_article_path string, new_article_path string",
)
def next_run_changes(folder):
    abstracts = read_table_rows(folder, "abstracts")
    early_rows = [row for row in abstracts if row.received_at < datetime(2025, 2, 1)]
    catalog = {
        row[0]: (row[1], *row[-2:])
        for row in sql_rows(folder, catalog_sql.LIVE_CATALOG)
    }
    first_run = _join_hits_to_catalog(
        catalog, sql_rows(folder, search_sql.PRUNED_HITS, abstracts=early_rows)
    )
    old, new = (
        {row[0]: (row[1], *row[3:]) for row in run}
        for run in (first_run, curated(folder))
    )
    for pmid in {pmid for pmid, _ in old.items() ^ new.items()}:
        change = (
            "added" if pmid not in old else "removed" if pmid not in new else "changed"
        )
        pairs = zip(old.get(pmid, [None] * 3), new.get(pmid, [None] * 3))
        yield pmid, change, *(value for pair in pairs for value in pair)


@returns(
    "pmid bigint, queries string, manifest_path string, license string, article_path string",
    "status string, size_bytes bigint, sha256 string",
)
def merged_and_exported(folder):
    catalog = {
        pmid: (path, *rest) for pmid, path, _, *rest in refreshed_catalog(folder)
    }
    digests = {path: digest for path, _, *digest in synced_files(folder)}
    for pmid, queries in sql_rows(folder, catalog_sql.PROVENANCE):
        *entry, path = catalog.get(pmid, [None] * 3)
        size, digest = digests.get(path, [None] * 2)
        status = "no_full_text" if path is None else "copied" if digest else "missing"
        yield pmid, queries, *entry, path, status, size, digest


@returns(
    "grp string, wiped boolean, n_released bigint, released_bytes bigint, n_kept bigint",
    "kept_bytes bigint",
)
def reclaimed_space(folder):
    def get_sizes_by_group(files):
        groups = defaultdict(list)
        for path, content in files:
            match = re.match("/mirror/oa_([^/]+)/xml/", path)
            groups[match and match[1]].append(len(content or b""))
        return groups

    files, wiped_dirs, _ = _simulate_sync(folder)
    before = get_sizes_by_group(
        (file.file_path, file.content)
        for file in read_table_rows(folder, "mirror_files")
    )
    after = get_sizes_by_group((path, content) for path, (_, content) in files.items())
    for grp in before.keys() | after.keys():
        wiped = f"/mirror/oa_{grp}/xml/" in wiped_dirs
        released = before[grp] if wiped else []
        yield grp, wiped, len(released), sum(released), len(after[grp]), sum(after[grp])


@returns("pmid bigint, column_name string, value string")
def all_merged_fields(folder):
    columns = {"manifest_path", "article_path", "queries"}
    latest_lines = {}
    manifests = {
        f"/mirror/oa_{package.grp}/xml/{package.manifest_name}": package.manifest_bytes
        for package in read_table_rows(folder, "packages")
    }
    for path in sorted(manifests, key=lambda path: (".incr." in path, path)):
        header, *records = _parse_header_and_records(manifests[path]) or [[]]
        columns.update(header)
        for line in (_record_to_dict(header, record) for record in records):
            line["article_path"] = _article_path(path, line.get("Article File"))
            latest_lines[_parse_int(line.get("PMID"))] = dict(line, manifest_path=path)
    for pmid, queries in sql_rows(folder, catalog_sql.PROVENANCE):
        line = latest_lines.get(pmid, {})
        fields = dict(
            line if line.get("Retracted") == "no" else {}, queries=queries or None
        )
        yield from ((pmid, name, fields.get(name)) for name in columns - {"", "PMID"})


def _root(document):
    """Parse XML text or bytes and return the root element, or None if it is not well-formed."""
    try:
        encoding = isinstance(document, bytes) and re.match(
            rb'<\?xml.*?encoding="(.*?)"', document
        )
        return ElementTree.fromstring(
            document.decode(encoding[1].decode()) if encoding else document
        )
    except (TypeError, LookupError, ValueError, ElementTree.ParseError):
        return None


@returns("file_name string, disease string, hit_count bigint, status string")
def search_counts(folder):
    for summary in read_table_rows(folder, "search_summaries"):
        root = _root(summary.xml_text)
        text = "" if root is None else root.findtext("Count", "").strip()
        if re.fullmatch("[+-]?[0-9]{1,18}", text):
            result = int(text), "ok"
        else:
            result = 0, (
                "malformed" if root is None else "not_integer" if text else "no_count"
            )
        yield summary.file_name, summary.file_name.removesuffix(".xml"), *result


@returns(
    "hit_rank bigint, disease string, hit_count bigint, log10_hits double, among_fewest boolean",
)
def ranking(folder):
    ranked = sorted(
        search_counts(folder), key=lambda summary: (-summary[2], summary[0])
    )
    return [
        (
            rank,
            disease,
            count,
            math.log10(count) if count > 0 else None,
            rank > len(ranked) - 5,
        )
        for rank, (_, disease, count, _) in enumerate(ranked, 1)
    ]


def least_covered(folder):
    return [row[1:3] for row in ranking(folder) if row[-1]]


@returns(
    "n_without_articles bigint, n_diseases bigint, percent_without_articles double"
)
def coverage(folder):
    counts = [summary[2] for summary in search_counts(folder)]
    if not counts:
        return [(0, 0, None)]
    percent = (Decimal(100 * counts.count(0)) / len(counts)).quantize(
        Decimal("0.01"), ROUND_HALF_UP
    )
    return [(counts.count(0), len(counts), float(percent))]


def _get_term_slugs(folder):
    return {term: slug for term, slug, *_ in sql_rows(folder, terms_sql.TERM_SLUGS)}


def term_counts(folder):
    counts = {name: count for name, _, count, _ in search_counts(folder)}
    return [
        (term, counts.get(f"{slug}.xml", 0))
        for term, slug in _get_term_slugs(folder).items()
    ]


@returns(
    "term string, hit_count bigint, has_keyword boolean, decision string, kept_term string",
    "fetch_order bigint",
)
def work_list(folder, only_flagged=False):
    kept_terms = {}
    for count, term in sorted((count, term) for term, count in term_counts(folder)):
        has_keyword = "syndrome" in term.lower()
        dedup_key = term if only_flagged and not has_keyword else (count, has_keyword)
        if count <= 0:
            yield term, count, has_keyword, "no_hits", None, None
        elif kept_terms.setdefault(dedup_key, term) == term:
            yield term, count, has_keyword, "fetch", term, len(kept_terms)
        else:
            yield term, count, has_keyword, "same_count", kept_terms[dedup_key], None


@returns(
    "term string, hit_count bigint, has_keyword boolean, decision string, kept_term string",
    "fetch_order bigint",
)
def keyword_work_list(folder):
    return work_list(folder, only_flagged=True)


@returns("term string, pmid bigint, article_path string, found_by_abstract boolean")
def full_text_hits(folder):
    contents = {
        file.file_path: file.content for file in read_table_rows(folder, "mirror_files")
    }
    paths = {row[0]: row[-1] for row in sql_rows(folder, catalog_sql.LIVE_CATALOG)}
    roots = {
        pmid: _root(contents.get(path))
        for pmid, path in paths.items()
        if pmid is not None
    }
    bodies = [
        (pmid, 1, None, False, " ".join(root.find("body").itertext()))
        for pmid, root in roots.items()
        if root is not None and root.find("body") is not None
    ]
    abstract_hits = set(sql_rows(folder, search_sql.ALTERNATIVE_HITS))
    return [
        (*hit, paths[hit[1]], hit in abstract_hits)
        for hit in sql_rows(folder, search_sql.ALTERNATIVE_HITS, abstracts=bodies)
    ]


def hit_lists(folder):
    hits = read_table_rows(folder, "hit_rows")
    return _group_by_key(
        (hit.hit_file, hit.pmid) for hit in hits if hit.pmid is not None
    )


@returns(
    "term string, kept_term string, n_articles bigint, n_not_in_kept bigint, n_lost bigint"
)
def prune_loss(folder):
    pmids_by_file = hit_lists(folder)
    decisions = list(work_list(folder))
    hits = {
        term: pmids_by_file[f"{slug}.csv"]
        for term, slug in _get_term_slugs(folder).items()
    }
    fetched = {pmid for row in decisions if row[3] == "fetch" for pmid in hits[row[0]]}
    return [
        (
            term,
            kept_term,
            len(hits[term]),
            len(hits[term] - hits[kept_term]),
            len(hits[term] - fetched),
        )
        for term, _, _, decision, kept_term, _ in decisions
        if decision == "same_count"
    ]


@returns("stem string, announced bigint, fetched bigint, status string")
def reconciled_counts(folder):
    expected_counts = {
        stem: count if status == "ok" else None
        for name, stem, count, status in search_counts(folder)
        if name.endswith(".xml")
    }
    names = {hit.hit_file for hit in read_table_rows(folder, "hit_rows")}
    pmids_by_file = hit_lists(folder)
    for stem in expected_counts.keys() | {
        name[:-4] for name in names if name.endswith(".csv")
    }:
        expected = expected_counts.get(stem)
        fetched = len(pmids_by_file[f"{stem}.csv"])
        if expected is None:
            status = "bad_summary" if stem in expected_counts else "no_summary"
        elif fetched < expected:
            status = "short" if fetched else "not_fetched"
        else:
            status = "ok" if fetched == expected else "over"
        yield stem, expected, fetched, status


@returns("source_table string, file_name string, reason string, size_bytes bigint")
def quarantined(folder):
    statuses = {name: status for name, _, _, status in search_counts(folder)}
    for table in ("article_sets", "search_summaries", "ontology_files"):
        for name, _, document in read_table_rows(folder, table):
            size = len(
                document.encode() if isinstance(document, str) else document or b""
            )
            if _root(document) is None:
                yield table, name, "malformed" if size else "empty", size
            elif table == "search_summaries" and statuses[name] != "ok":
                yield table, name, statuses[name], size


def element_to_tuple(element):
    """Convert an element to nested tuples that compare equal regardless of serialisation."""
    children = tuple((element_to_tuple(child), child.tail) for child in element)
    return element.tag, tuple(sorted(element.attrib.items())), element.text, children


def copies(folder, fetched_before=datetime.max):
    """Yield (pmid, file_name, position, title, element tuple) per copy, in precedence order."""
    article_sets = [
        s
        for s in read_table_rows(folder, "article_sets")
        if s.fetched_at < fetched_before
    ]
    for name, _, text in sorted(
        article_sets, key=lambda s: (len((s.xml_text or "").encode()), s.file_name)
    ):
        root = _root(text)
        for position, copy in enumerate(
            [] if root is None else root.findall("PubmedArticle"), 1
        ):
            pmid = _parse_int(copy.findtext("MedlineCitation/PMID", "").strip())
            title = copy.find("MedlineCitation/Article/ArticleTitle")
            if pmid is not None:
                text = None if title is None else "".join(title.itertext())
                yield pmid, name, position, text, element_to_tuple(copy)


@returns(
    "pmid bigint, file_name string, position int, title string, abstract string, journal string",
    "pub_year int",
)
def archived_copies(folder):
    paths = (
        "ArticleTitle",
        "Abstract/AbstractText",
        "Journal/Title",
        "Journal//PubDate/Year",
    )
    latest_by_pmid = {}
    for name, _, text in sorted(
        read_table_rows(folder, "article_sets"), key=lambda s: (s[1], s[0])
    ):
        root = _root(text)
        for position, copy in enumerate(
            [] if root is None else root.findall("PubmedArticle"), 1
        ):
            first = copy.findall("MedlineCitation/Article")[:1]
            titles, sections, journals, years = (
                [
                    "".join(node.itertext())
                    for article in first
                    for node in article.findall(path)
                ]
                for path in paths
            )
            year = years[0].strip() if years else ""
            latest_by_pmid[
                _parse_int(copy.findtext("MedlineCitation/PMID", "").strip())
            ] = (
                name,
                position,
                next(iter(titles), None),
                " ".join(sections) if sections else None,
                next(iter(journals), None),
                _parse_int(year) if len(year) == 4 else None,
            )
    return [
        (pmid, *record) for pmid, record in latest_by_pmid.items() if pmid is not None
    ]


@returns(
    "pmid bigint, file_name string, position int, title string, article_xml string"
)
def stored_copies(folder, fetched_before=datetime.max):
    return list(
        {
            copy[0]: copy for copy in reversed(list(copies(folder, fetched_before)))
        }.values()
    )


@returns("pmid bigint, run_no int, file_name string, position int, title string")
def copies_of_two_runs(folder):
    runs = [
        (2, stored_copies(folder)),
        (1, stored_copies(folder, datetime(2025, 1, 5))),
    ]
    return {
        copy[0]: (copy[0], run, *copy[1:4]) for run, stored in runs for copy in stored
    }.values()


@returns("pmid bigint, file_name string, position int, title string")
def restored_sets(folder):
    titles = {copy[0]: copy[3] for copy in stored_copies(folder)}
    return [(*copy[:3], titles[copy[0]]) for copy in copies(folder)]


def pending_sets(folder):
    return [
        (name, fetched_at)
        for name, fetched_at, text in read_table_rows(folder, "article_sets")
        if fetched_at >= datetime(2025, 1, 5) or _root(text) is None
    ]


@returns("file_name string, position int, set_name string, pmid bigint")
def membership(folder):
    return [
        (name, pos, name.removesuffix(".xml"), pmid)
        for pmid, name, pos, *_ in copies(folder)
    ]


@returns(
    "file_name string, n_copies bigint, n_stored bigint, n_only_here bigint",
    "n_title_conflicts bigint",
)
def savings(folder):
    all_copies = list(copies(folder))
    stored = {copy[0]: copy for copy in stored_copies(folder)}
    files_by_pmid = _group_by_key(copy[:2] for copy in all_copies)
    for name, _, text in read_table_rows(folder, "article_sets"):
        if _root(text) is not None:
            file_copies = [copy for copy in all_copies if copy[1] == name]
            yield (
                name,
                len(file_copies),
                sum(copy == stored[copy[0]] for copy in file_copies),
                len(
                    {
                        copy[0]
                        for copy in file_copies
                        if files_by_pmid[copy[0]] == {name}
                    }
                ),
                sum(copy[3] != stored[copy[0]][3] for copy in file_copies),
            )


def _parse_ontologies(folder):
    files = sorted(read_table_rows(folder, "ontology_files"))
    return [(file, root) for file in files if (root := _root(file.content)) is not None]


@returns("file_name string, position int, disorder_id bigint, name string")
def vocabulary(folder):
    return [
        (
            file.file_name,
            position,
            _parse_int(element.get("id")),
            element.findtext("Name"),
        )
        for file, root in _parse_ontologies(folder)
        for position, element in enumerate(root.iterfind(".//Disorder"), 1)
        if element.findtext("Name")
    ]


@returns(
    "pmid bigint, start_offset int, end_offset int, mention string, disorder_id bigint"
)
def mentions(folder):
    archive = sql_rows(folder, search_sql.ARCHIVE)
    articles = [
        (pmid, title or "", abstract or "") for pmid, _, title, abstract, *_ in archive
    ]
    names = [
        (name, disorder)
        for *_, disorder, name in vocabulary(folder)
        if disorder is not None
    ]
    chars = set(
        "".join(text for row in articles + names for text in row if type(text) is str)
    )
    statement = (
        f"SELECT term, lower({terms_sql.ascii_fold_sql('term')}) FROM query_terms"
    )
    fold_map = dict(sql_rows(folder, statement, query_terms=enumerate(chars)))

    def tokenize(text):
        """Return (token, start, end) for each token, with offsets into the original text."""
        offsets = [i for i, char in enumerate(text) for _ in fold_map[char]] + [
            len(text)
        ]
        matches = re.finditer("[a-z0-9]+", "".join(map(fold_map.get, text)))
        return [
            (match[0], offsets[match.start()], offsets[match.end()])
            for match in matches
        ]

    ids_by_name = _group_by_key(
        (tuple(token[0] for token in tokenize(name)), id_) for name, id_ in names
    )
    lengths = sorted(set(map(len, ids_by_name)) - {0}, reverse=True)
    for pmid, title, abstract in articles:
        for text, offset in ((title, 0), (abstract, len(title) + 1)):
            tokens, last_end = tokenize(text), 0
            for ngram in (
                tokens[i : i + length] for i in range(len(tokens)) for length in lengths
            ):
                start, end, name = (
                    ngram[0][1],
                    ngram[-1][2],
                    tuple(token[0] for token in ngram),
                )
                if start >= last_end and name in ids_by_name:
                    last_end = end
                    yield pmid, offset + start, offset + end, text[start:end], min(
                        ids_by_name[name]
                    )


def _normalize_term(name):
    normalized = name.replace(" and/or ", " or ").replace(" or/and ", " or ")
    return re.sub(r"[\w-]+ or \w+", r"(\g<0>)", normalized)


@returns("term_no bigint, rare_disease string")
def term_list(folder):
    return enumerate(
        map(_normalize_term, dict.fromkeys(row[3] for row in vocabulary(folder))), 1
    )


@returns(
    "disorder_id bigint, change string, old_name string, new_name string, needs_search boolean",
)
def release_diff(folder):
    release_dates = {
        file.file_name: file.released
        for file in read_table_rows(folder, "ontology_files")
    }
    names = defaultdict(dict)
    for file_name, _, disorder_id, name in vocabulary(folder):
        if disorder_id is not None:
            names[release_dates[file_name]].setdefault(disorder_id, name)
    old, new = (
        names[day] for day in [None, None, *sorted(set(release_dates.values()))][-2:]
    )
    searched_terms = set(map(_normalize_term, old.values()))
    for key in {key for key, _ in old.items() ^ new.items()}:
        change = (
            "added" if key not in old else "removed" if key not in new else "renamed"
        )
        needs_search = key in new and _normalize_term(new[key]) not in searched_terms
        yield key, change, old.get(key), new.get(key), needs_search


def bfs_distances(edges, seeds):
    """Return {node: (hops, smallest BFS predecessor)} for non-seed nodes reachable from `seeds`."""
    visited, frontier, hops = {}, set(seeds), 0
    while frontier:
        hops += 1
        steps = [
            (node, parent) for parent in frontier for node in edges.get(parent, ())
        ]
        discovered = _group_by_key(
            step for step in steps if step[0] not in visited and step[0] not in seeds
        )
        visited |= {node: (hops, min(parents)) for node, parents in discovered.items()}
        frontier = set(discovered)
    return visited


@returns("disorder_id bigint, ancestor_id bigint, distance int")
def ancestors(folder):
    def iter_parent_edges(element, parent):
        if element.tag == "Disorder":
            yield (disorder_id := _parse_int(element.get("id"))), parent
            parent = disorder_id
        for child in element:
            yield from iter_parent_edges(child, parent)

    edges = (
        edge
        for _, root in _parse_ontologies(folder)
        for edge in iter_parent_edges(root, None)
    )
    parents = _group_by_key(edge for edge in edges if None not in edge)
    return [
        (child, ancestor, hops)
        for child in parents
        for ancestor, (hops, _) in bfs_distances(parents, {child}).items()
    ]


def _ontology_hits(folder):
    return sql_rows(
        folder, search_sql.ALTERNATIVE_HITS, query_terms=list(term_list(folder))
    )


@returns("disorder_id bigint, n_descendants bigint, n_own bigint, n_total bigint")
def rollup(folder):
    hits = _group_by_key(_ontology_hits(folder))
    direct_hits = defaultdict(set)
    for _, _, disorder_id, name in vocabulary(folder):
        direct_hits[disorder_id] |= hits[_normalize_term(name)]
    descendants = _group_by_key(
        (ancestor, child) for child, ancestor, _ in ancestors(folder)
    )
    return [
        (
            key,
            len(descendants[key]),
            len(direct_hits[key]),
            len(direct_hits[key].union(*(direct_hits[c] for c in descendants[key]))),
        )
        for key in set(direct_hits) - {None}
    ]


@returns(
    "pmid bigint, n_terms bigint, queries string, license string, article_path string"
)
def ontology_corpus(folder):
    catalog = {row[0]: row[-2:] for row in sql_rows(folder, catalog_sql.LIVE_CATALOG)}
    return [
        (pmid, len(terms), "|".join(sorted(terms)), *catalog.get(pmid, (None, None)))
        for pmid, terms in _group_by_key(
            (pmid, term) for term, pmid in _ontology_hits(folder)
        ).items()
    ]


def greedy_cover(subsets, max_picks=15):
    universe, covered = set().union(*subsets.values()), set()
    for pick_no in range(1, max_picks + 1):
        if covered == universe:
            return
        best = min(subsets, key=lambda name: (-len(subsets[name] - covered), name))
        n_new = len(subsets[best] - covered)
        covered |= subsets[best]
        yield pick_no, best, n_new, len(covered), len(covered) / len(universe)


def _build_citation_graph(folder):
    links = read_table_rows(folder, "citation_links")
    return dict(
        _group_by_key(
            (src, dst) for src, dst in links if dst is not None and src != dst
        )
    )


@returns("pmid bigint, hops int, via_pmid bigint")
def snowball(folder):
    seeds = set().union(*hit_lists(folder).values())
    return [
        (pmid, *route)
        for pmid, route in bfs_distances(_build_citation_graph(folder), seeds).items()
    ]


@returns("pmid bigint, score double, n_searches bigint")
def page_rank(folder):
    graph = _build_citation_graph(folder)
    articles = set(graph).union(*graph.values())
    scores = {pmid: 1 / len(articles) for pmid in articles}
    for _ in range(20):
        dangling_mass = sum(scores[pmid] for pmid in articles - graph.keys())
        next_scores = {
            pmid: (0.15 + 0.85 * dangling_mass) / len(articles) for pmid in articles
        }
        for pmid, targets in graph.items():
            for target in targets:
                next_scores[target] += 0.85 * scores[pmid] / len(targets)
        scores = next_scores
    n_searches = Counter(pmid for pmids in hit_lists(folder).values() for pmid in pmids)
    return [(pmid, score, n_searches[pmid]) for pmid, score in scores.items()]
