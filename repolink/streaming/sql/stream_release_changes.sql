-- uses: build_orders
SELECT identifier, root_url, o.tag, p.tag AS marker
FROM build_orders o LEFT JOIN scan_published p USING (identifier)
