SELECT * FROM location_report ORDER BY TotalVendas DESC NULLS LAST
