-- The list holds the code points of windows-1251's bytes 128 to 191; А to я follow in order.
-- uses: file_encodings
SELECT root_url, tag, path, encoding,
       CASE encoding
           WHEN 'utf-8' THEN try(decode(content))
           WHEN 'windows-1251' THEN array_to_string([
               chr(CASE WHEN b < 128 THEN b WHEN b >= 192 THEN b + 848 ELSE [
                   1026, 1027, 8218, 1107, 8222, 8230, 8224, 8225,
                   8364, 8240, 1033, 8249, 1034, 1036, 1035, 1039,
                   1106, 8216, 8217, 8220, 8221, 8226, 8211, 8212,
                   NULL, 8482, 1113, 8250, 1114, 1116, 1115, 1119,
                   160, 1038, 1118, 1032, 164, 1168, 166, 167,
                   1025, 169, 1028, 171, 172, 173, 174, 1031,
                   176, 177, 1030, 1110, 1169, 181, 182, 183,
                   1105, 8470, 1108, 187, 1112, 1029, 1109, 1111
               ][b - 127] END) FOR b IN bytes], '')
       END AS text
FROM file_encodings
