-- Accessions trimmed of white space; the text of the largest seq wins.
SELECT regexp_replace(accession, '^\s+|\s+$', '', 'g') AS accession,
       arg_max(text, seq) AS text
FROM text_cache
GROUP BY 1
