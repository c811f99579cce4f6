SELECT * FROM provinces
