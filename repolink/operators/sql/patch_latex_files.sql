-- uses: tool_texts
SELECT root_url, tag, path,
       if(path = 'latex/Makefile',
          regexp_replace(text, '\bpdflatex\b', 'pdflatex -interaction batchmode', 'g'),
          array_to_string([
              regexp_replace(line, '(\\usepackage)(\{babel\})', '\1[russian]\2')
              FOR line IN string_split(text, chr(10))], chr(10))) AS text
FROM tool_texts
SEMI JOIN (SELECT * FROM repo_files WHERE origin = 'checkout' AND path = 'Makefile')
    USING (root_url, tag)
WHERE path IN ('latex/Makefile', 'latex/refman.tex')
