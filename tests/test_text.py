"""Tests for text edits, paths and charsets, using hand-computed cases and Python's codecs."""

from random import Random

import pytest
from pyspark.sql.functions import col, lit

from repolink.functions import paths, text
from repolink.operators import doc_text
from repolink.operators.files import with_decoded_text
from repolink.operators.manifests import package_flags, read_manifests
from tests.support import assert_rows, create_df

CONTENTS = doc_text.CONTENTS_START_TAG

CASES = {
    "linkify": (
        text.linkify,
        {
            "see http://a.b/c, ftp://d": 'see <a href="http://a.b/c,">http://a.b/c,</a> ftp://d',
            "https://$1\r\nHTTP://x": '<a href="https://$1\r">https://$1\r</a>\nHTTP://x',
        },
    ),
    "line_breaks": (
        text.line_breaks,
        {
            "a\n\nb\n": "a<br>\n<br>\nb<br>\n",
            "a": "a<br>",
            "a\r\n": "a\r<br>\n",
            "": "",
            None: None,
        },
    ),
    "escape_html": (
        text.escape_html,
        {'<a b="&lt;">': "&lt;a b=&quot;&amp;lt;&quot;&gt;"},
    ),
    "config": (
        lambda config: doc_text.build_site_config(config, lit("$1 \\\nRECURSIVE")),
        {
            "PROJECT_NAME = x\r\n": "PROJECT_NAME = $1 \\\nRECURSIVE\n",
            "RECURSIVELY\n HAVE_DOT = NO": "RECURSIVE = YES\n HAVE_DOT = NO",
            "x\rUML_LOOK\nVERBATIM_HEADERS": "x\rUML_LOOK\nVERBATIM_HEADERS = NO",
        },
    ),
    "longer_key_wins": (
        lambda config: text.overlay_settings(config, {"CALL": "YES", "CALLER": "NO"}),
        {"CALLS\nCALLERS": "CALL = YES\nCALLER = NO", "": "", None: None},
    ),
    "front_page": (
        lambda page: doc_text.front_page(page, lit(f"$1\\{CONTENTS}\n")),
        {
            f"{CONTENTS}x\n</div>\n": f"{CONTENTS}x\n$1\\{CONTENTS}\n</div>\n",
            CONTENTS * 2: f"{CONTENTS * 2}\n$1\\{CONTENTS}\n",
            "<p>\n": "<p>\n",
        },
    ),
    "whole_words": (
        lambda line: text.replace_in_lines(line, r"(?<!\w)a\.b(?!\w)", "$X"),
        {"a.b xa.b a.b_ éa.bé a-b": "$X xa.b a.b_ é$Xé a-b"},
    ),
    "repo_basename": (
        paths.repo_basename,
        {"/r/team/beta/": "beta", "/r/beta//": "", "solo": "solo", "a/b/\n": "\n"},
    ),
    "extension": (
        paths.extension,
        {"a.b/c": "", "x.tar.GZ": "gz", "x.Ж": "Ж", "x.": ""},
    ),
    "resolve_relative": (
        lambda link: paths.resolve_relative(lit("p/html/i.html"), link),
        {
            "a": "p/html/a",
            "./x//../a/": "p/html/a",
            "../../../a": "a",
            "../..": "",
            "...": "p/html/...",
        },
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_column_functions_return_expected_values(spark, name):
    column_fn, expected = CASES[name]
    input_df = create_df(spark, [(value,) for value in expected], "given string")
    assert_rows(
        input_df.withColumn("result", column_fn(col("given"))), expected.items()
    )


def test_read_manifests_drops_unsafe_lines(spark):
    lines = [b"BASEDIR=a", b"BASEDIR=..", b"BASEDIR=a/b", b"BASEDIR=c\r", b"BASEDIR= b"]
    lines += [b"PKGS=gtk+-3.0  gee-0.8", b"PKGS=$(id)", b"PKGS=gee-0.8"]
    files_df = create_df(
        spark, [("r", "1", "checkout", "valadoc_env", b"\n".join(lines))], "repo_files"
    )
    manifests_df = read_manifests(files_df, ()).withColumn(
        "flags", package_flags(col("packages"))
    )
    manifest = manifests_df.first()
    assert manifest.basedirs == ["a", " b"]
    assert manifest.flags == "--pkg=gtk+-3.0 --pkg=gee-0.8 --pkg=gee-0.8"


@pytest.mark.parametrize(
    "fallbacks",
    [(), ("windows-1251",), ("ascii", "shift_jis", "windows-1252", "koi8-r")],
)
def test_decoding_matches_python_codecs(spark, fallbacks):
    # Synthetic input: every byte value, malformed UTF-8, and random combinations of these.
    fragments = [bytes([byte]) for byte in range(256)]
    fragments += [b"\xed\xa0\x80", b"\xc0\x80", b"\xf4\x90\x80\x80"] * 20
    fragments += [b"\xef\xbb\xbf", "Ж😀".encode()] * 20
    rng = Random(2)
    contents = {b"".join(rng.choices(fragments, k=n % 4)) for n in range(3000)} | {
        *fragments,
        None,
    }

    def reference_decode(content):
        for charset in (
            ("utf-8", *fallbacks) if content is not None and 0 not in content else ()
        ):
            try:
                return charset, content.decode(charset)
            except UnicodeDecodeError:
                continue
        return "unknown", None

    files_df = create_df(spark, [(content,) for content in contents], "content binary")
    assert_rows(
        with_decoded_text(files_df, fallbacks),
        [(content, *reference_decode(content)) for content in contents],
    )
