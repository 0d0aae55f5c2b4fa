SELECT * FROM staff WHERE office = 'PARIS'
