SELECT * FROM vendor_files WHERE false
