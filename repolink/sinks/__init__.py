"""Writers for tables, the tracker's database, dumps and served folders."""
