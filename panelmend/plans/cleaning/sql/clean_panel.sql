SELECT * FROM calendar_panel
