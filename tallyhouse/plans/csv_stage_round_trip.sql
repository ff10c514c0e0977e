SELECT * FROM aftersale_tickets
