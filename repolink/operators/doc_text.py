"""Text transformations for embedding generated documentation in the tracker's pages."""

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, length, lit, regexp_extract, when

from repolink.functions import text as edit
from repolink.operators.files import (
    CHECKOUT_ORIGIN,
    TOOL_ORIGIN,
    TREE_KEYS,
    is_file,
    select_readme,
    get_tool_texts,
    with_decoded_text,
)
from repolink.operators.rules import BlockDeletion, Edit, Rule, apply_rules
from repolink.scaling import materialize, salted_join

CONFIG_PATH = "doxygen.conf"
FOOTER_PATH = "footer.html"
STYLESHEET_PATH = "html/doxygen.css"
INDEX_PAGE_PATH = "html/index.html"
LATEX_MAKEFILE_PATH = "latex/Makefile"
LATEX_SOURCE_PATH = "latex/refman.tex"
LATEX_PDF_PATH = "latex/refman.pdf"
# A PDF is built for releases that have this file in their root directory.
PDF_TRIGGER_PATH = "Makefile"

CONTENTS_START_TAG = '<div class="contents">'

# Site-wide Doxygen settings. PROJECT_NAME is set per build.
SITE_SETTINGS = {
    "OUTPUT_LANGUAGE": "English",
    "BUILTIN_STL_SUPPORT": "YES",
    "EXTRACT_ALL": "YES",
    "EXTRACT_PRIVATE": "YES",
    "EXTRACT_STATIC": "YES",
    "EXTRACT_LOCAL_METHODS": "YES",
    "EXTRACT_ANON_NSPACES": "YES",
    "FORCE_LOCAL_INCLUDES": "YES",
    "SHOW_DIRECTORIES": "YES",
    "RECURSIVE": "YES",
    "SOURCE_BROWSER": "YES",
    "VERBATIM_HEADERS": "NO",
    "REFERENCED_BY_RELATION": "YES",
    "REFERENCED_RELATION": "YES",
    "GENERATE_LATEX": "YES",
    "HAVE_DOT": "YES",
    "UML_LOOK": "YES",
    "TEMPLATE_RELATIONS": "YES",
    "CALL_GRAPH": "YES",
    "CALLER_GRAPH": "YES",
    "EXCLUDE_PATTERNS": ".hg .git",
    "HTML_FOOTER": FOOTER_PATH,
    "EXTRA_PACKAGES": "babel",
}

# Avoid restyling the host page's body, run pdflatex non-interactively, and enable Russian text.
STANDARD_RULES = (
    Rule(
        STYLESHEET_PATH,
        r"^body, table, div, p, dl \{$",
        "table, p, dl {",
        whole_path=True,
    ),
    Rule(
        LATEX_MAKEFILE_PATH,
        r"(?<!\w)pdflatex(?!\w)",
        "pdflatex -interaction batchmode",
        whole_path=True,
    ),
    Rule(
        LATEX_SOURCE_PATH,
        r"\\usepackage\{babel\}",
        r"\usepackage[russian]{babel}",
        first_only=True,
        whole_path=True,
    ),
)

# Delete the CSS blocks that would override the host page's styles.
STANDARD_DELETIONS = (
    BlockDeletion(STYLESHEET_PATH, "h1.groupheader {", "}", whole_path=True),
    BlockDeletion(STYLESHEET_PATH, "a {", "}", whole_path=True),
)

# Rules for a Russian-language site that is served under a base URL and sets its own font sizes.
LOCALISING_RULES = (
    Rule(".html", 'href="/', 'href="$BASE/'),
    Rule("index.html", r"\$BASE/login", "$BASE/account", first_only=True),
    Rule(".css", "font-size: [0-9]+px", "font-size: inherit"),
    Rule(".conf", "^OUTPUT_LANGUAGE.*$", "OUTPUT_LANGUAGE = Russian", first_only=True),
    Rule(
        ".tex",
        r"\\usepackage(\[[a-z]+\])?\{babel\}",
        r"\usepackage[english,russian]{babel}",
        first_only=True,
    ),
)


def build_symbol_link_script(files: DataFrame) -> Iterator[Edit]:
    """Yield edits that link calls to their symbols, for a site with its own menu and base URL.

    Emits one rule per class documented in any tree, longest name first. The class names are
    fetched to the driver one partition at a time.
    """
    yield BlockDeletion(".css", ".menu a {", "}")
    yield BlockDeletion(".html", "<ul>", "</ul>")
    class_name = regexp_extract("path", r"\Ahtml/class_([a-z]+)\.html\z", 1).alias(
        "name"
    )
    class_pages = files.filter(
        is_file(TOOL_ORIGIN) & col("path").startswith("html/class_")
    )
    class_names = class_pages.select(class_name).filter(col("name") != "").distinct()
    for (symbol,) in class_names.orderBy(
        length("name").desc(), "name"
    ).toLocalIterator():
        yield Rule(
            ".html", rf"{symbol}\(", f'<a href="/symbols#{symbol}">{symbol}</a>('
        )
    yield Rule(".html", 'href="/', 'href="$BASE/')


def build_title(project_name: Column, tag: Column) -> Column:
    """Build the documentation title for a release."""
    return concat(project_name, lit("-"), tag)


def build_site_config(
    config: Column, title: Column, overrides: Mapping[str, str] = SITE_SETTINGS
) -> Column:
    """Apply the site settings and the release title to a Doxygen config."""
    return edit.overlay_settings(config, {"PROJECT_NAME": title, **overrides})


def render_readme_html(text: Column, escape: bool) -> Column:
    """Render a plain-text README as HTML, turning URLs into links and preserving line breaks."""
    return edit.line_breaks(edit.linkify(edit.escape_html(text) if escape else text))


def front_page(page: Column, readme: Column) -> Column:
    """Insert the rendered README at the top of the index page's contents."""
    return edit.insert_after_lines(page, CONTENTS_START_TAG, readme)


def overlay_configs(
    files: DataFrame, targets: DataFrame, overrides: Mapping[str, str] = SITE_SETTINGS
) -> DataFrame:
    """Return the patched config ``text`` for each target identifier and repository tag."""
    target_names = materialize(
        targets.select("root_url", "identifier", "name"), "targets"
    )
    configs = salted_join(get_tool_texts(files, CONFIG_PATH), target_names, "root_url")
    text = build_site_config(
        col("text"), build_title(col("name"), col("tag")), overrides
    )
    return configs.select("identifier", "tag", text.alias("text"))


def patch_stylesheets(
    files: DataFrame, rules: Sequence[Edit] = STANDARD_RULES + STANDARD_DELETIONS
) -> DataFrame:
    """Return the patched stylesheet ``text`` of each tree."""
    return apply_rules(get_tool_texts(files, STYLESHEET_PATH), rules).select(
        *TREE_KEYS, "text"
    )


def patch_print_files(
    files: DataFrame, rules: Sequence[Edit] = STANDARD_RULES
) -> DataFrame:
    """Return the path and patched ``text`` of the LaTeX files of each tree that needs a PDF."""
    pdf_triggers = files.filter(is_file(CHECKOUT_ORIGIN, PDF_TRIGGER_PATH))
    latex_files = get_tool_texts(files, LATEX_MAKEFILE_PATH, LATEX_SOURCE_PATH)
    patched = apply_rules(
        latex_files.join(pdf_triggers, list(TREE_KEYS), "left_semi"), rules
    )
    return patched.select(*TREE_KEYS, "path", "text")


def extract_readme_texts(
    files: DataFrame, fallback_encodings: Sequence[str]
) -> DataFrame:
    """Return the path and ``text`` of each tree's README; the text is null if decoding fails."""
    return with_decoded_text(select_readme(files), fallback_encodings).select(
        *TREE_KEYS, "path", "text"
    )


def splice_readmes(
    files: DataFrame, fallback_encodings: Sequence[str], escape: bool
) -> DataFrame:
    """Insert each tree's README into its index page ``text``, counting insertions in ``n_inserts``."""
    readmes = extract_readme_texts(files, fallback_encodings).select(
        *TREE_KEYS, render_readme_html(col("text"), escape).alias("readme")
    )
    page, readme = col("text"), col("readme")
    n_inserts = when(
        readme != "", edit.count_lines_with(page, CONTENTS_START_TAG)
    ).otherwise(0)
    return (
        get_tool_texts(files, INDEX_PAGE_PATH)
        .join(readmes, list(TREE_KEYS), "left")
        .select(
            *TREE_KEYS,
            front_page(page, readme).alias("text"),
            n_inserts.cast("bigint").alias("n_inserts"),
        )
    )
