SELECT * FROM calendar_figures
