SELECT * FROM clean_staffs
