"""Helpers that build synthetic packages and the input tables of a mock package server."""

from tests.odd_rows import LATE, manifest, listing_html, tar_gz
from tests.support import write_table


def package(name, *pmids, retracted="no", damaged=False):
    """Build a fetched package row in which every article's content is the package name."""
    archive = tar_gz(*((f"{pmid}.xml", name.encode()) for pmid in pmids))
    manifest_csv = manifest(*(f"{pmid}.xml,,,{pmid},,{retracted}" for pmid in pmids))
    return (
        name,
        name.split("_")[1],
        LATE,
        manifest_csv,
        archive[:-9] if damaged else archive,
    )


def server(output_dir, *packages):
    """Write the listings and packages tables and return their paths."""
    html = listing_html(*(name for name, *_ in packages))
    listings = [
        (n, grp, LATE, html) for n, grp in enumerate({row[1] for row in packages})
    ]
    return write_table(output_dir, "listings", listings), write_table(
        output_dir, "packages", packages
    )
