-- include: landing
-- include: doc
-- include: item
-- include: status
-- include: snapshot
-- include: flat
-- include: chart
WITH counts AS (SELECT snapshot_date, playlist_id, artist_name, count(*) AS cantidad FROM chart
             WHERE artist_name IS NOT NULL GROUP BY 1, 2, 3),
  rows AS (SELECT snapshot_date, playlist_id, string_agg('    <tr>' || chr(10) || '      <td>' || replace(replace(replace(artist_name, '&', '&amp;'), '<', '&lt;'), '>', '&gt;') || '</td>' || chr(10) || '      <td>' || CAST(cantidad AS VARCHAR) || '</td>' || chr(10) || '    </tr>' || chr(10), '' ORDER BY artist_name) AS body
           FROM counts GROUP BY 1, 2)
SELECT s.snapshot_date, s.playlist_id, 'Resumen de Cantidad por Artista' AS subject,
       '<table border="1" class="dataframe">' || chr(10) || '  <thead>' || chr(10) || '    <tr style="text-align: right;">' || chr(10) || '      <th>artist_name</th>' || chr(10) || '      <th>cantidad</th>' || chr(10) || '    </tr>' || chr(10) || '  </thead>' || chr(10) || '  <tbody>' || chr(10) || coalesce(r.body, '') || '  </tbody>' || chr(10) || '</table>' AS html
FROM snapshot s LEFT JOIN rows r USING (snapshot_date, playlist_id)
WHERE s.snapshot_date = DATE '2024-02-15'
