"""Small input tables of edge cases and malformed records.

All names, texts and corrupt files are synthetic test data.
"""

import gzip
import io
import tarfile
from datetime import date, datetime, timedelta

EARLY = datetime(2024, 12, 20, 2, 30)
LATE = datetime(2025, 2, 1, 23, 59, 59, 999_999)
HUGE_PMID = 999_999_999_999_999_999
HEADER = "Article File,Article Citation,AccessionID,PMID,License,Retracted"


def baseline(grp, block="B1", day="2024-12-17"):
    return f"oa_{grp}_xml.{block}.baseline.{day}.filelist.csv"


def increment_name(grp, day):
    return f"oa_{grp}_xml.incr.{day}.filelist.csv"


def mirror_path(grp, name):
    return f"/mirror/oa_{grp}/xml/{name}"


def listing_html(*names):
    return "".join(f'<a href="{name}">{name}</a>' for name in names)


def tar(*members):
    """Build an uncompressed tar archive from (name, content) pairs.

    Content is bytes for a regular file, None for a directory, or a string for a symlink target.
    """
    buffer = io.BytesIO()
    with tarfile.open(fileobj=buffer, mode="w") as archive:
        for name, content in members:
            entry = tarfile.TarInfo(name)
            if content is None:
                entry.type = tarfile.DIRTYPE
            elif isinstance(content, str):
                entry.type, entry.linkname = tarfile.SYMTYPE, content
            else:
                entry.size = len(content)
            archive.addfile(entry, io.BytesIO(content) if entry.isreg() else None)
    return buffer.getvalue()


def tar_gz(*members):
    return gzip.compress(tar(*members))


def manifest(*lines):
    return "\n".join([HEADER, *lines, ""]).encode()


def article(pmid, title="<ArticleTitle>A title</ArticleTitle>"):
    return (
        f"<PubmedArticle><MedlineCitation><PMID>{pmid}</PMID>"
        f"<Article>{title}</Article></MedlineCitation></PubmedArticle>"
    )


def article_set_xml(*children):
    return "<PubmedArticleSet>" + "\n".join(children) + "</PubmedArticleSet>"


def disorder_xml(disorder_id, name, *children):
    child_list = f"<ChildList>{''.join(children)}</ChildList>" if children else ""
    return f'<Disorder id="{disorder_id}"><Name>{name}</Name>{child_list}</Disorder>'


def _listings():
    pages = [
        ("new", EARLY, listing_html(baseline("new", day="2024-06-18"))),
        (
            "new",
            LATE,
            listing_html(
                increment_name("new", "2025-01-02"),
                baseline("new", "z9"),
                baseline("new"),
            ),
        ),
        ("new", LATE + timedelta(1), None),
        ("gap", LATE, "<h1>503</h1>"),
        (
            "gap",
            LATE,
            listing_html(
                baseline("gap"),
                *(increment_name("gap", f"2025-01-0{day}") for day in range(1, 7)),
                increment_name("gap", "2025-02-30"),
                increment_name("gap", "0000-01-01"),
                increment_name("new", "2025-01-09"),
                increment_name("GAP", "2025-01-09"),
                "oa_gap_xml.incr.2025-01-08.tar.gz",
            ),
        ),
        (
            "c.+",
            LATE,
            listing_html(
                increment_name("c.+", "2025-01-01"), increment_name("cxx", "2025-01-02")
            ),
        ),
        (
            "lost",
            LATE,
            listing_html(baseline("lost"), increment_name("lost", "2025-01-01")),
        ),
        (
            "bare",
            LATE,
            listing_html(
                increment_name("bare", "2025-01-01"),
                increment_name("bare", "2025-01-02"),
            ),
        ),
        ("done", LATE, listing_html(baseline("done"))),
        ("down", LATE, None),
    ]
    return [(index, *row) for index, row in enumerate(pages)]


def _packages():
    text = b"<article>text</article>"
    valid_archive = tar_gz(("A/1.xml", text), ("A/2.xml", b"x" * 2000))
    bad_checksum = valid_archive[:-8] + bytes(4) + valid_archive[-4:]
    truncated_header = gzip.compress(tar(("A/1.xml", text), ("A/2.xml", text))[:1100])
    reordered_manifest = (
        '\ufeffPMID,Extra,"Article File",Retracted,Article Citation\r\n\r\n'
        '21,x,A/1.xml,no,"Comma, ""quote""\r\nand break"\r\n'
        " 22,x,A/é.xml\r\n"
        '23,x,"",no,5" disk,surplus\r\n'
        f"1{HUGE_PMID},,A/1.xml,no, padded \r\n"
        ",\r\n"
        "007,x,A/7.xml,no,last"
    ).encode()
    packages = [
        (
            baseline("new"),
            manifest("A/1.xml,c,T1,1,CC0,no", "A/2.xml,c,T2,2,CC0,no"),
            valid_archive,
        ),
        (
            baseline("new", "z9"),
            reordered_manifest,
            tar_gz(("A/1.xml", b"z9"), ("A/é.xml", b"")),
        ),
        (
            increment_name("new", "2025-01-02"),
            manifest("A/1.xml,c,T1,1,CC BY,no", "A/same.xml,c,T2,2,CC0,yes"),
            tar_gz(
                ("A", None),
                ("A/1.xml", b"first"),
                ("A/link.xml", "1.xml"),
                ("A/1.xml", b""),
                ("A/same.xml", text),
                (f"B/deep/{'long' * 40}.xml", text),
            ),
        ),
        (
            increment_name("gap", "2025-01-02"),
            manifest("A/1.xml,c,T3,3,CC0,no") + b"\xff",
            valid_archive,
        ),
        (
            increment_name("gap", "2025-01-04"),
            manifest("A/4.xml,c,T4,4,CC0,no"),
            tar_gz(),
        ),
        (increment_name("gap", "2025-01-05"), manifest(), valid_archive[:-20]),
        (
            increment_name("gap", "2025-01-06"),
            manifest("6.xml,c,T6,6,CC0,no"),
            tar_gz(("6.xml", text)),
        ),
        (
            increment_name("c.+", "2025-01-01"),
            manifest('A/1.xml,"open,T9,9,CC0,no'),
            valid_archive,
        ),
        (increment_name("lost", "2025-01-01"), b"", tar_gz()),
        (increment_name("bare", "2025-01-01"), None, valid_archive),
        (
            increment_name("bare", "2025-01-02"),
            b"\n\n" + manifest("A/1.xml", "A/2.xml"),
            valid_archive,
        ),
        (increment_name("junk", "2025-01-01"), manifest(), None),
        (increment_name("junk", "2025-01-02"), manifest(), b""),
        (increment_name("junk", "2025-01-03"), manifest(), tar(("A/1.xml", text))),
        (increment_name("junk", "2025-01-04"), manifest(), bad_checksum),
        (increment_name("junk", "2025-01-05"), None, truncated_header),
        (
            increment_name("junk", "2025-01-06"),
            manifest(),
            gzip.compress(b"<html>not a tar</html>"),
        ),
    ]
    return [(name, name.split("_")[1], LATE, *files) for name, *files in packages]


def _mirror_files():
    files = {
        mirror_path("new", baseline("new", day="2024-06-18")): None,
        mirror_path("new", baseline("new")): None,
        mirror_path("new", "A/1.xml"): b"old",
        mirror_path("new", "A/2.xml"): None,
        mirror_path("new", "A/same.xml"): b"<article>text</article>",
        mirror_path("new", "A/gone.xml"): None,
        mirror_path("newer", "A/kept.xml"): b"another group",
        mirror_path("gap", baseline("gap")): None,
        mirror_path("gap", increment_name("gap", "2025-01-01")): None,
        mirror_path("gap", increment_name("gap", "2025-01-03")): b"held",
        mirror_path("gap", increment_name("gap", "2025-01-02") + ".tmp"): b"",
        mirror_path("gap", increment_name("gap", "2025-01-02") + "\n"): b"",
        mirror_path("gap", "old/" + increment_name("gap", "2025-01-04")): b"",
        mirror_path("gap", increment_name("new", "2025-01-02")): None,
        mirror_path("gap", increment_name("gap", "2025-13-01")): None,
        mirror_path("gap", "A/1.xml"): b"one",
        mirror_path("gap", "A/3.xml"): b"",
        mirror_path("gap", "A/5.xml"): None,
        mirror_path("gap", "A/7.xml"): (
            '<?xml version="1.0" encoding="ISO-8859-1"?><!DOCTYPE a SYSTEM "http://invalid/a.dtd">'
            "<a><front><body>renal</body></front><body>Sjögren<p>Zo<!-- joined -->rp &#115;yndrome"
            "</p>cy<i/>st</body>la la<body>cyst tremor</body></a>"
        ).encode("latin-1"),
        mirror_path("gap", "A/11.xml"): b"<a>Zorp syndrome, but no body</a>",
        mirror_path("gap", "top.xml"): b"in no folder",
        mirror_path("gap", "C/notes.txt"): b"not an article",
        mirror_path("lost", "A/1.xml"): b"wiped in vain",
        mirror_path("done", baseline("done")): None,
        mirror_path("done", "A/7.xml"): b"seven",
        "/elsewhere/A/1.xml": b"outside",
    }
    return [(path, EARLY, content) for path, content in files.items()]


def _manifest_rows():
    special_chars = ' Lead, "quoted"\nsecond line\r\nthird\rfourth \\ é '
    manifests = {
        mirror_path("gap", baseline("gap")): [
            (1, "A/1.xml", "T1", "CC0", "no"),
            (2, "A/2.xml", "T2", "CC0", "no"),
            (3, "A/3.xml", "T3", None, "yes"),
            (5, "A/5.xml", "T5", "", "no"),
            (7, "A/7.xml", "T7", "CC0", "no"),
            (0, "A/z1.xml", "Z1", "CC0", "no"),
            (0, "A/z2.xml", "Z2", "CC0", "no"),
            (None, "A/n1.xml", "N1", "CC0", "no"),
            (None, "A/n2.xml", None, "CC0", "no"),
            (-4, "", "M4", "CC0", "no"),
            (HUGE_PMID, None, "H", "CC0", "no"),
        ],
        mirror_path("gap", increment_name("gap", "2025-01-01")): [
            (2, "A/2.xml", "T2", "CC0", "yes"),
            (3, "A/3.xml", "T3", None, "yes"),
            (8, "A/8.xml", "T8", "CC0", "no"),
            (8, "A/8b.xml", "T8b", "CC0", "No"),
            (9, None, None, None, None),
            (10, "A/10.xml", "T10", "CC0", "no "),
        ],
        mirror_path("gap", increment_name("gap", "2025-01-02")): [
            (11, "A/11.xml", "T11", "CC0", "no")
        ],
        mirror_path("gap", increment_name("gap", "2025-01-20")): [
            (3, "A/3.xml", "T3", None, "no"),
            (9, None, None, None, None),
            (12, "A/1.xml", "T12", "CC BY", "no"),
        ],
        mirror_path("new", increment_name("new", "2024-07-01")): [
            (12, "A/12.xml", "T12", "CC0", "yes")
        ],
        mirror_path("zzz", baseline("zzz", day="2025-01-10")): [
            (2, "A/2.xml", "T2", "CC0", "no")
        ],
        mirror_path("é", increment_name("é", "2025-02-30")): [
            (13, "A/13.xml", "T13", "CC0", "no")
        ],
        "/myxml/oa_x/xml/_hidden.2025-1-5.filelist.csv": [
            (14, "A/14.xml", "T14", "CC0", "no")
        ],
        mirror_path("a/b", "m.csv"): [(16, "A/16.xml", "T16", "CC0", "no")],
        "relative path": [(15, "#15.xml", "T15", None, "no")],
    }
    return [
        (
            path,
            3 * line,
            file,
            special_chars if line % 2 == 0 else "",
            accession_id,
            LATE,
            pmid,
            licence,
            retracted,
        )
        + (datetime(2025, 1, 2 + line % 3, line),)
        for path, lines in manifests.items()
        for line, (pmid, file, accession_id, licence, retracted) in enumerate(lines)
    ]


def _ontology_files():
    old_release = date(2024, 7, 1)
    new_release = date(2024, 12, 2)
    chain = disorder_xml(111, "Link")
    for disorder_id in range(110, 100, -1):
        chain = disorder_xml(disorder_id, "Link", chain)
    old_disorders = disorder_xml(
        1,
        "Rare disease",
        disorder_xml(2, "renal or/and hepatic cyst", disorder_xml(3, "Zorp syndrome")),
        '<Disorder id="4"><Type><Name>Not its name</Name></Type></Disorder>',
        disorder_xml(
            "x5",
            "a or b or c",
            disorder_xml(6, " Padded &amp; <!-- note -->joined <i>cut</i> off"),
        ),
        disorder_xml(7, "", disorder_xml(3, "Zorp Syndrome")),
        disorder_xml(8, "Dropped"),
    )
    new_disorders = (
        disorder_xml(
            3, "Weiß ataxia", disorder_xml(1, "Rare disease"), disorder_xml(3, "Itself")
        )
        + disorder_xml(2, "renal and/or hepatic cyst", chain)
        + '<Disorder id="009"><Name>x-linked or y-linked</Name><Name>Second</Name></Disorder>'
        + disorder_xml(10, "Dropped")
    )
    latin1_prolog = '<?xml version="1.0" encoding="ISO-8859-1"?><!DOCTYPE R SYSTEM "http://invalid/r.dtd">'
    shift_jis_xml = (
        f'<?xml version="1.0" encoding="Shift_JIS"?><R>{disorder_xml(12, "症例")}</R>'
    )
    return [
        (
            "2023/a.xml",
            date(2023, 1, 1),
            f"<R>{disorder_xml(11, 'Ancient')}</R>".encode("utf-16"),
        ),
        ("old/a.xml", old_release, f"\ufeff<R>{old_disorders}</R>".encode()),
        (
            "new/a.xml",
            new_release,
            f"{latin1_prolog}<R>{new_disorders}</R>".encode("latin-1"),
        ),
        ("new/b.xml", new_release, shift_jis_xml.encode("shift_jis")),
        (
            "new/cut.xml",
            new_release,
            f"<R>{disorder_xml(20, 'Early')}<Disorder".encode(),
        ),
        ("new/empty.xml", new_release, b""),
        (
            "new/mislabelled.xml",
            new_release,
            f"<R>{disorder_xml(21, 'é')}</R>".encode("latin-1"),
        ),
        (
            "new/unknown.xml",
            new_release,
            b'<?xml version="1.0" encoding="no-such"?><R/>',
        ),
    ]


TERMS = [
    "Zorp syndrome",
    "Zorp syndrome",
    "zorp  SYNDROME ",
    "Zorp/syndrome",
    "Zorp-syndrome",
    "Zorb syndrome",
    "Zrp sindrome qqqq",
    "(renal or hepatic) cyst",
    "(renal or renal) (cyst or nothere)",
    "(nothere or cysts) renal",
    "(x-linked or y)-linked",
    "(--- or cyst)",
    "(--- or +++)",
    "(a or b) or c",
    "(renal OR hepatic) cyst",
    "renal and/or hepatic or/and cyst",
    "Weiß ataxia with with tremor",
    "Weiss ataxia With tremor",
    "Weiss\xa0ataxia\xa0with\xa0tremor",
    "Sjo\u0308gren–Θ\tβ2",
    "Sjögren",
    "la la",
    "cyst tremor",
    "症例",
    ".hidden",
    "",
    "  ",
    None,
]


def _abstracts():
    rows = [
        (1, 1, EARLY, "Zorp syndrome", "A renal cyst and a hepatic cyst.", 2020, "eng"),
        (1, 1, EARLY, "Zorp syndrome", "A renal cyst and a hepatic cyst.", 2020, "eng"),
        (2, 2, EARLY, "Syndrome of ZORP", None, 2021, "ENG"),
        (2, 1, LATE, "Zorp syndrome", "An older revision, received late.", 2019, "eng"),
        (3, 1, EARLY, "Hepatic cyst", "Soon deleted.", 2020, "eng"),
        (3, 2, LATE),
        (4, 1, EARLY),
        (4, 2, LATE, None, "WEIẞ ataxia\nwith tremor; la la la.", None, None),
        (5, 1, EARLY, "Renal cyst cyst", "Zorq or X-linked", 2014, "eng"),
        (5, 3, LATE, "Renal cyst", "tremor, Zorq or hepatic X-linked", 2024, "eng"),
        (6, 5, EARLY),
        (6, 4, LATE, "Zorp syndrome", "Must stay deleted.", 2020, "eng"),
        (7, 1, LATE, "Sjögren–θ Β2", "症例a症例 or c İ \N{KELVIN SIGN}", 2023, "ger"),
        (8, 1, EARLY, "", "", 2020, "eng"),
        (12, 1, EARLY, "Rare disease", "filler " * 3000 + "y linked cyst", 2022, "eng"),
        (
            HUGE_PMID,
            -1,
            EARLY,
            "Zorp syndrome",
            "zorp syndrome, zorp syndrome",
            2020,
            "eng",
        ),
    ]
    return [
        (
            (
                *row[:3],
                False,
                *row[3:5],
                "A journal",
                *row[5:],
                [None, True, False][row[0] % 3],
            )
            if len(row) > 3
            else (*row, True, *[None] * 6)
        )
        for row in rows
    ]


def _search_summaries():
    counts = {
        "Zorp syndrome": "3",
        "Zorp_syndrome": "+3",
        "Zorb syndrome": "\n 003\t",
        "Sjögren": "3",
        "la la": "3",
        "_renal or hepatic_ cyst": "7",
        "": "2",
        "zero": "0",
        "negative": "-1",
        "empty": " ",
        "word": "many",
        "arabic": "٣",
        "long": f"1{HUGE_PMID}",
        "twice.xml": "1<!-- note -->2<Inner>3</Inner>",
    }
    simple_documents = {
        f"{stem}.xml": f"<R><Count>{text}</Count></R>" for stem, text in counts.items()
    }
    documents = simple_documents | {
        "nested.xml": "<R><Set><Count>9</Count></Set><Count>5</Count><Count>6</Count></R>",
        "deep.xml": '<!DOCTYPE R SYSTEM "http://invalid/r.dtd"><R><S><Count>9</Count></S></R>',
        "root.xml": "<Count>4</Count>",
        "cut.xml": "<R><Count>4</Count>",
        "blank.xml": "",
        "null.xml": None,
        "other.txt": "<R><Count>1</Count></R>",
    }
    return [(name, LATE, text) for name, text in documents.items()]


def _hit_rows():
    pmids_by_file = {
        "Zorp syndrome.csv": [1, 2, 2, None, 3],
        "Zorp_syndrome.csv": [3, 2, 1],
        "Zorb syndrome.csv": [1, 5, 99],
        "la la.csv": [2, 98, 97, 96],
        "_renal or hepatic_ cyst.csv": [1, 5, 7, 8, 0, -4, HUGE_PMID],
        ".hidden.csv": [1, 5, 7, 8, 0, -4],
        "copy 100% é+*.csv": [-4, 0, 8, 7, 5, 1, 1],
        ".csv": [None],
        "a/b.csv": [12, 13, 14, 15],
        "n" * 300: [12, 13, 14, 16],
        "..": [13, 14, 16, 17],
        "list.gz": [14, 16, 17, 18],
        "everything.csv": range(30),
    }
    return [
        (name, 10_000 * line, pmid, EARLY + timedelta(hours=7 * line))
        for name, pmids in pmids_by_file.items()
        for line, pmid in enumerate(pmids)
    ]


def _article_sets():
    inline_markup_article = article(
        " 2\n", "<ArticleTitle> A <i>marked</i>&#13; &lt;title&gt; é</ArticleTitle>"
    )
    nested_pmid_article = article(8).replace(
        "<PMID>8</PMID>", "<Comment><PMID>8</PMID></Comment>"
    )
    prolog = (
        '<?xml version="1.0" encoding="ISO-8859-1"?><!DOCTYPE S [<!ENTITY e "entity">]>'
    )
    xml_by_file = {
        "large.xml": article_set_xml(
            article(1, "<ArticleTitle>Other</ArticleTitle>"),
            "<PubmedBookArticle><PMID>6</PMID></PubmedBookArticle>",
            f"<!-- {article(7)} -->",
            nested_pmid_article,
            article("x9"),
            f"<Wrapper>{article(10)}</Wrapper>",
            article(2, ""),
            article(3, "<ArticleTitle/>"),
            article(3, ""),
        ),
        "declared.xml": prolog
        + article_set_xml(
            inline_markup_article, article(4, "<ArticleTitle>&e;</ArticleTitle>")
        ),
        "cut.xml": article_set_xml(article(11))[:-5],
        "described.xml": article_set_xml(
            article(
                5,
                "<Journal><Issue><PubDate><Year> 2020 </Year></PubDate></Issue><Title>J</Title>"
                "</Journal><Abstract><AbstractText>One <b>bold</b></AbstractText><AbstractText/>"
                "</Abstract><Abstract><AbstractText>two</AbstractText></Abstract>",
            ),
            article(
                13,
                "<Journal><PubDate><Year>20200</Year></PubDate></Journal><Abstract/>",
            ),
        ),
        "_small.xml": article_set_xml(article(1)),
        "equal size": article_set_xml(article(1)),
        "none.xml": article_set_xml(),
        "doubled.xml": article_set_xml(article(12)) * 2,
        "blank.xml": "",
        "null.xml": None,
    }
    return [
        (name, EARLY if n < 3 else LATE, text)
        for n, (name, text) in enumerate(xml_by_file.items())
    ]


def _citation_links():
    chain = [(pmid, pmid + 1) for pmid in range(200, 203)]
    irregular_links = [
        (1, 2),
        (1, 2),
        (2, 1),
        (2, 2),
        (3, None),
        (5, 200),
        (1, 200),
        (203, 201),
    ]
    return [*chain, *irregular_links, (300, 301), (400, 400), (7, HUGE_PMID - 1)]


def tables():
    """Return the rows of each input table as tuples in schema order, keyed by table name."""
    return {
        "listings": _listings(),
        "packages": _packages(),
        "mirror_files": _mirror_files(),
        "manifest_rows": _manifest_rows(),
        "ontology_files": _ontology_files(),
        "query_terms": [(2 * index, term) for index, term in enumerate(TERMS)],
        "abstracts": _abstracts(),
        "search_summaries": _search_summaries(),
        "hit_rows": _hit_rows(),
        "article_sets": _article_sets(),
        "citation_links": _citation_links(),
    }
