SELECT * FROM literal_panel
