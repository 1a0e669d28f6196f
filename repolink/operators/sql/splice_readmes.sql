-- uses: tool_texts, render_readmes
SELECT root_url, tag,
       coalesce(array_to_string([
           if(html <> '' AND contains(line, '<div class="contents">'),
              rtrim(line, chr(10)) || chr(10) || html, line)
           FOR line IN lines], ''), '') AS text,
       len([1 FOR line IN lines IF html <> '' AND contains(line, '<div class="contents">')])
           AS n_inserts
FROM tool_texts t LEFT JOIN render_readmes USING (root_url, tag)
WHERE t.path = 'html/index.html'
