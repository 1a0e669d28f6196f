-- uses: doc_targets, tool_texts
WITH configs AS (
    SELECT identifier, tag, text,
           [['PROJECT_NAME', name || '-' || tag], ['OUTPUT_LANGUAGE', 'English'],
            ['VERBATIM_HEADERS', 'NO'], ['EXCLUDE_PATTERNS', '.hg .git'],
            ['HTML_FOOTER', 'footer.html'], ['EXTRA_PACKAGES', 'babel']]
           || [[flag, 'YES'] FOR flag IN [
               'BUILTIN_STL_SUPPORT', 'EXTRACT_ALL', 'EXTRACT_PRIVATE', 'EXTRACT_STATIC',
               'EXTRACT_LOCAL_METHODS', 'EXTRACT_ANON_NSPACES', 'FORCE_LOCAL_INCLUDES',
               'SHOW_DIRECTORIES', 'RECURSIVE', 'SOURCE_BROWSER', 'REFERENCED_BY_RELATION',
               'REFERENCED_RELATION', 'GENERATE_LATEX', 'HAVE_DOT', 'UML_LOOK',
               'TEMPLATE_RELATIONS', 'CALL_GRAPH', 'CALLER_GRAPH']] AS settings
    FROM doc_targets JOIN tool_texts USING (root_url)
    WHERE path = 'doxygen.conf'
)
SELECT identifier, tag, array_to_string([
    coalesce([s[1] || ' = ' || s[2] FOR s IN settings IF prefix(line, s[1])][1], line)
    FOR line IN string_split(text, chr(10))], chr(10)) AS text
FROM configs
